"""Entry points of the corpus operators: each takes ``(spark, data_dir)`` and
returns the full result over the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import quality
from paddock.llm.chat import rotate_perspectives
from paddock.llm.collocations import top_collocations
from paddock.llm.decontaminate import find_passages
from paddock.llm.html import extract_main_text
from paddock.llm.jaccard import jaccard_classes
from paddock.llm.licenses import with_licenses
from paddock.llm.lines import drop_repeated_lines
from paddock.llm.mixing import mix_sources
from paddock.llm.pii import KINDS, find_personal_data
from paddock.llm.runs import with_runs
from paddock.llm.tokens import count_tokens, ranked_vocabulary
from paddock.llm.toxicity import Model, fit_toxicity, score_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page, its main text."""
    pages = extract_main_text(_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much personal data of each kind it holds, and where."""
    found = find_personal_data(_table(spark, data_dir, "documents"))

    def listed(spans):
        names = F.array(*map(F.lit, KINDS))
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    counts = [number(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its quality measures and whether all rules keep it."""
    docs = _table(spark, data_dir, "documents")
    rules = dict(quality.RULES)
    for measured_anyway in ("too few words", "repeated passages"):
        del rules[measured_anyway]
    order = quality.order_rules(docs, rules)
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        "doc_id", "text", quality.word_count(text).alias("n_words"),
        quality.word_characters(text).cast("bigint").alias("word_chars"),
        quality.symbol_count(text).alias("n_symbols"),
        quality.duplicate_lines(text).alias("n_dup_lines"),
        quality.repeated_words(text).alias("n_repeat_words"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    verdict = quality.first_rejection(F.col("text"), rules, order)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                           "n_repeat_words", failed.alias("base_failed"),
                           F.when(failed, False).otherwise(verdict.isNull()).alias("kept"))


def dialogues_by_perspective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as each of its participants would have it."""
    return rotate_perspectives(_table(spark, data_dir, "conversations"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its tokens under the vocabulary in the tokenizer folder."""
    return count_tokens(_table(spark, data_dir, "documents"), ranked_vocabulary()).select(
        "doc_id", "n_tokens")


def held_out(doc_id):
    """A fifth of all documents, whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> Model:
    """The toxicity model of the labelled documents that are not held out."""
    labels = _table(spark, data_dir, "labels")
    return fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how likely it is toxic, and the verdict at one half."""
    docs = _table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, docs, data_dir)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the component of documents that share nine tenths of their
    three-word shingles."""
    return jaccard_classes(_table(spark, data_dir, "documents"), percent=90, shingle_words=3)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words stand in ten-word passages of
    benchmark items, and which items those are."""
    found = find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"),
                          window=10)
    hit = F.size("hits").cast("bigint")
    return found.select("doc_id", "n_words", hit.alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"),
                        F.size("near_items").cast("bigint").alias("n_near_items"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without the lines that their source repeats on a fiftieth of its pages."""
    return drop_repeated_lines(_table(spark, data_dir, "documents"), max_share=0.02)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to read in which order, so that the sources are as even as
    reading none more than twice as often as another allows."""
    return mix_sources(_table(spark, data_dir, "documents"), max_repeats=2.0).select(
        "doc_id", "source", "mix_pass", "mix_position")


def longest_runs(docs: DataFrame) -> DataFrame:
    """Per document, its periodic runs of words: how many, the one with the most
    periods, and digests of all runs and of the text with each run cut to one period."""
    found = with_runs(docs.select("doc_id", "text"))
    longest = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *(
        run[name].cast("string") for name in ("start", "length", "period"))), F.lit("\n")))
    found = found.withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how often and where the fixed phrases of licences stand, and the
    labels of all licences it names."""
    found = with_licenses(_table(spark, data_dir, "documents"))
    phrases = F.filter("notices", lambda notice: notice["form"] == "phrase")
    counted = F.filter("notices", lambda notice: notice["kept"] | (notice["form"] == "phrase"))

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    starts = phrases["start"]
    return found.select("doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(counted).alias("labels"),
                        F.col("license_score").alias("score"))


def phrases_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return top_collocations(_table(spark, data_dir, "documents"), top=2000)
