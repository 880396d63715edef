"""dermaspark: a Spark-native product-review catalog and recommender.

The package builds a review-level skincare catalog from product and review
exports (join, clean, lexicon sentiment, per-product normalised scores,
ingredient concern tags, hashed text embeddings), answers whole tables of
customer requests with similarity retrieval, ingredient search and weighted
ranking, and turns stored text-model answers into typed rows.

Every operator is a DataFrame transformation; nothing is collected to the
driver except bounded, one-row aggregates.
"""

__version__ = "0.1.0"
