"""Prepare a document corpus for training: known languages, no duplicates, a set mix, packed sequences."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.language_id import identify, train
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.ngram_join import near_duplicates
from ledgerline.llm.packing import default_tokenizer, pack_documents
from ledgerline.llm.repeated_spans import remove_repeated_spans
from ledgerline.sources.tables import checkpoint_dir, read_table

#: Passages from this many bytes on are removed where they repeat: some 35 words.
REPEATED_BYTES = 200


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every language that the labelled ones are written in.

    Null texts have no letters. Repeated rows are judged alike; further columns stay as they are, whatever their names.
    Without labelled documents only those without letters go.
    """
    judged = identify(docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("row")), train(docs))
    return judged.where("NOT rejected").select("text", "row.*").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id; repeated rows go too.

    Documents without a word are like no other and stay. Documents without an id are compared like others, and stay
    only if no copy has one. Further columns stay as they are.
    """
    # Ids made from the text lie above all others.
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    named = docs.select(F.coalesce("doc_id", made).alias("doc_id"), "text", F.struct(*docs.columns).alias("row"))
    groups = near_duplicates(named).where("doc_id = component_id").select("doc_id").distinct()
    kept = named.select("doc_id", F.xxhash64("text").alias("text_hash"), "row").join(groups, "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that several documents share; documents of which nothing is left go.

    Texts without a shared passage stay, null and empty ones included. Repeated rows share all they have.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = remove_repeated_spans(docs.select("doc_id", "text", F.struct(*rest).alias("row")), length=REPEATED_BYTES)
    # A cut may fall inside a character; what is left of it shows as a replacement character and goes.
    whole = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") > 0, F.translate(whole, "\ufffd", "")).otherwise(whole)
    cut = cut.where("n_removed = 0 OR length(kept) > 0").select("doc_id", text.alias("text"), "row.*")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    A null source is one of its own, and null texts weigh nothing. Rows that are equal in id and text share the copies
    that all of them get. Further columns stay as they are.
    """
    copies = mix_sources(docs).groupBy("row_key").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")).where("copies > 0")
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct(*docs.columns).alias("row")).join(copies, "row_key")
    place = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    own = F.floor(F.col("copies") / F.col("rows")) + (F.col("place") <= F.col("copies") % F.col("rows")).cast("int")
    taken = keyed.withColumn("place", place).withColumn("own", own).where("own > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "own"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, in sequences without padding.

    Null texts are empty: a document end alone. Repeated rows are packed each. Further columns are left out.
    """
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each writes its result to the shared checkpoint folder for the next."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
