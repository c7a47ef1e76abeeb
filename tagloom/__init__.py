"""tagloom: a content recommender for tagged fiction catalogues, built on Spark DataFrames.

The package lands raw work records, keeps relational works/tags/links tables up to date,
cleans tags and summaries, builds weighted tag, TF-IDF and metadata features, embeds texts
with a caller-supplied encoder, and answers "which works are most like this one?" for a
table of seeds by sparse or dense cosine similarity.
"""

__version__ = "0.1.0"
