"""Convert raw documents to training tokens: filter toxic content, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory. Every stage except
the last returns rows of `docs` with all columns preserved, regardless of their names. Null text is
treated as empty, null IDs sort last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.llm.corpus import DOC_KEY_COLUMNS, build_doc_key, read_documents
from celltally.llm.exact_dedup import find_exact_duplicates
from celltally.llm.mixing import build_standard_mix
from celltally.llm.near_dedup import find_near_duplicates
from celltally.llm.sentence_pieces import encode_pieces, get_default_model_path
from celltally.llm.sieve import deduplicate_by_key
from celltally.llm.toxicity import corpus_toxicity_model, score_toxicity
from celltally.storage.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the corpus's labelled documents."""
    model = corpus_toxicity_model(spark, sf_dir)
    scored_df = score_toxicity(docs, model, carry=[F.struct("*").alias("document")])
    return scored_df.filter("predicted = 0").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per distinct text, ignoring whitespace. Identical rows are also deduplicated."""
    return _filter_documents(docs, find_exact_duplicates(docs, carry=build_doc_key()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Identical rows are also deduplicated."""
    return _filter_documents(docs, find_near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents sampled by the mix in training order, each at most twice."""
    return build_standard_mix(docs).arrange(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row of the mix as one row of SentencePiece token IDs."""
    return encode_pieces(docs, get_default_model_path())


def _filter_documents(docs: DataFrame, dedup_results_df: DataFrame) -> DataFrame:
    agg_exprs = F.count("*").alias("copies"), F.bool_or("kept").alias("wanted")
    key_stats_df = materialize(
        dedup_results_df.groupBy(*DOC_KEY_COLUMNS).agg(*agg_exprs)
    )
    keyed_df = docs.select(*build_doc_key(), F.struct("*").alias("document"))
    return deduplicate_by_key(keyed_df, key_stats_df, DOC_KEY_COLUMNS).select(
        "document.*"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
