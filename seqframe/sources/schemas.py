"""Fixed schemas of the input tables, so reads never depend on inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CORPUS_DOCS = _schema(
    ("doc_id", LongType()), ("path", StringType()), ("text", StringType()),
    ("fetched_at", TimestampType()),
)
REVIEWS = _schema(
    ("review_id", LongType()), ("film_id", LongType()), ("split", StringType()),
    ("text", StringType()), ("label", IntegerType()), ("rating", IntegerType()),
    ("submitted_at", TimestampType()), ("loaded_at", TimestampType()),
)
WORDPIECES = _schema(("token_id", IntegerType()), ("token", StringType()))
CHECKPOINTS = _schema(
    ("ckpt_id", LongType()), ("run_id", LongType()), ("kind", StringType()),
    ("epoch", IntegerType()), ("best_acc", DoubleType()), ("stale_epochs", IntegerType()),
    ("alphabet", StringType()), ("saved_at", TimestampType()),
)
MODEL_TENSORS = _schema(
    ("ckpt_id", LongType()), ("name", StringType()), ("shape", ArrayType(IntegerType())),
    ("values", ArrayType(FloatType())),
)
PROMPTS = _schema(
    ("prompt_id", LongType()), ("ckpt_id", LongType()), ("prompt", StringType()),
    ("n_chars", IntegerType()), ("temperature", DoubleType()), ("seed", LongType()),
    ("requested_at", TimestampType()),
)
TRAIN_RUNS = _schema(
    ("run_id", LongType()), ("task", StringType()), ("resumed_from", LongType()),
    ("started_at", TimestampType()), ("seq_len", IntegerType()), ("batch_size", IntegerType()),
    ("hidden_dim", IntegerType()), ("n_layers", IntegerType()), ("dropout", DoubleType()),
    ("lr", DoubleType()), ("max_epochs", IntegerType()), ("patience", IntegerType()),
    ("max_batches", IntegerType()), ("notes", StringType()),
)
BATCH_LOG = _schema(
    ("run_id", LongType()), ("epoch", IntegerType()), ("split", StringType()),
    ("batch_idx", IntegerType()), ("loss", DoubleType()), ("num_correct", DoubleType()),
    ("n_samples", IntegerType()), ("attempt", IntegerType()), ("logged_at", TimestampType()),
)
SOURCE_FILES = _schema(
    ("file_id", LongType()), ("path", StringType()), ("content", StringType()),
    ("modified_at", TimestampType()),
)
ARCHIVES = _schema(
    ("archive_id", LongType()), ("name", StringType()), ("payload", BinaryType()),
    ("uploaded_at", TimestampType()),
)
EMBEDDINGS = _schema(
    ("vec_id", LongType()), ("embedding", ArrayType(FloatType())), ("label", IntegerType()),
)

BY_NAME = {
    "corpus_docs": CORPUS_DOCS, "reviews": REVIEWS, "wordpieces": WORDPIECES,
    "checkpoints": CHECKPOINTS, "model_tensors": MODEL_TENSORS, "prompts": PROMPTS,
    "train_runs": TRAIN_RUNS, "batch_log": BATCH_LOG, "source_files": SOURCE_FILES,
    "archives": ARCHIVES, "embeddings": EMBEDDINGS,
}
