"""Declared schemas of the raw exports. Inputs are never schema-inferred."""

from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("ingredients", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("primary_category", T.StringType()),
    T.StructField("secondary_category", T.StringType()),
    T.StructField("highlights", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("loves_count", T.LongType()),
    T.StructField("size", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

REVIEWS = T.StructType([
    T.StructField("review_seq", T.LongType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("is_recommended", T.DoubleType()),
    T.StructField("helpfulness", T.DoubleType()),
    T.StructField("skin_type", T.StringType()),
    T.StructField("review_title", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("submission_time", T.TimestampType()),
    T.StructField("shard", T.IntegerType()),
])

DICTIONARY_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("skin_type", T.StringType()),
    T.StructField("concerns", T.ArrayType(T.StringType())),
    T.StructField("ingredients", T.ArrayType(T.StringType())),
    T.StructField("submitted_at", T.TimestampType()),
])

FORM_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("skin_type", T.StringType()),
    T.StructField("concerns", T.StringType()),
    T.StructField("ingredients", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

MODEL_ANSWERS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("response_text", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("answered_at", T.TimestampType()),
])

SCORER_LEXICON = T.StructType([
    T.StructField("entry", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

ENCODER_PIECES = T.StructType([
    T.StructField("piece", T.StringType()),
    T.StructField("weights", T.ArrayType(T.FloatType())),
])

BY_NAME = {
    "products": PRODUCTS,
    "reviews": REVIEWS,
    "dictionary_lines": DICTIONARY_LINES,
    "lexicon": LEXICON,
    "requests": REQUESTS,
    "form_requests": FORM_REQUESTS,
    "model_answers": MODEL_ANSWERS,
    "scorer_lexicon": SCORER_LEXICON,
    "encoder_pieces": ENCODER_PIECES,
}

# Double columns whose NaN means "missing" and becomes NULL on ingest.
NAN_COLUMNS = {
    "products": ("price_usd", "rating"),
    "reviews": ("price_usd", "rating", "is_recommended", "helpfulness"),
}
