"""Jobs over the text tables, each over all rows; they take the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.llm import decontamination, exact_dedup, language_id, license_scan, main_text, near_duplicates, personal_data, quality_ranking, source_mixing, url_rules

#: Judged before any word rule; the longest that fits wins.
SITE_RULES = (
    url_rules.site_rule("allow", "org/"),
    url_rules.site_rule("block", "example.org/es/"),
    url_rules.site_rule("block", "example.org/en/1"),
    url_rules.site_rule("allow", "com/fr/"),
    url_rules.site_rule("block", "com/de/"),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels; the rest is held out."""
    docs, held_out = _table(spark, root, "documents"), _fold("doc_id", 3) == 1
    model = quality_ranking.train(docs, _table(spark, root, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_ranking.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in a mix that weighs sources by the square root of their size."""
    return source_mixing.mixed(_table(spark, root, "documents").select("doc_id", "source"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out."""
    docs, held_out = _table(spark, root, "documents"), _fold("doc_id", 4) == 2
    model = language_id.train(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_scan.license_notices(_table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which; a twentieth of its words is too much."""
    hits = decontamination.benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of the equal texts stays."""
    return exact_dedup.copy_groups(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    texts = _table(spark, root, "pages").select("page_id", "url", main_text.main_text_column(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the address of every page allows its use, and the site rule that says so."""
    judged = url_rules.judged(_table(spark, root, "pages").select("page_id", "url"), (*SITE_RULES, *url_rules.WORD_RULES))
    site = F.when(F.col("rule").isin([r.name for r in SITE_RULES]), F.col("rule"))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates.similar_groups(_table(spark, root, "documents"), width=3, percent=90)


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data, with a digest of the kinds that are always reported."""
    always = {k.name for k in personal_data.KINDS if k.always}

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = personal_data.personal_data(_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        *[number(kind) for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*always))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
