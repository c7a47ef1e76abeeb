"""DataFrame-to-DataFrame operators of the recommender: corpus building, features,
similarity scoring, table maintenance, candidate selection and embedding."""
