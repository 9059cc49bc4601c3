"""Jobs that apply the operators to the documents, pages and embeddings tables
(``<name>.parquet``) of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from payweek.llm.decontamination import benchmark_spans
from payweek.llm.filters import failed_filters, filter_interactions
from payweek.llm.language import language_of, learn_languages
from payweek.llm.manifests import build_manifest, folded, proofs, row_digest, siblings_digest
from payweek.llm.mixing import mix_sources
from payweek.llm.near_duplicates import near_duplicate_groups
from payweek.llm.nearest import top_inner_products
from payweek.llm.packing import pack_documents
from payweek.llm.passages import repeated_passages
from payweek.llm.secret_scan import secret_spans
from payweek.llm.urls import block_score, host_of, labelled_urls, matching_rule, path_of, train_urls
from payweek.scratch import RunTables


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def held_out() -> Column:
    """A fifth of the documents, never learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def run_language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score."""
    docs = table(spark, base_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id."""
    return near_duplicate_groups(table(spark, base_dir, "documents"))


def run_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages that documents share: doc_id, start_word, n_words, first."""
    return repeated_passages(table(spark, base_dir, "documents"))


def run_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a weighted mix of all sources takes of every document: doc_id,
    size, source_size, target, taken."""
    return mix_sources(table(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def run_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bins that hold all documents: bin, bin_offset, doc_id, start_word, n_words."""
    return pack_documents(table(spark, base_dir, "documents"))


#: Host and path rules of the page filter; the longest that fits decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def run_url_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page's URL: page_id, host, path, rule, verdict, score."""
    parts = table(spark, base_dir, "pages").select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(URL_RULES))).withColumn(
        "score", block_score(F.col("host"), F.col("path"), train_urls(labelled_urls())))
    ruled = F.create_map(*[F.lit(x) for rule in URL_RULES.items() for x in rule])[F.col("rule")]
    verdict = F.coalesce(ruled, F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def run_nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth vector: query_id, rank, vec_id, score."""
    return top_inner_products(table(spark, base_dir, "embeddings"), "vec_id % 20 = 0")


def run_secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per document: counts by kind and the digest of those that the
    text shows plainly, and all spans, those of decoded layers included."""
    found = table(spark, base_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("finds"))
    plain = F.filter("finds", lambda x: ~x["decoded"])
    count = lambda kind: F.size(F.filter(plain, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda finds: F.array_join(F.transform(finds, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(plain), 256).alias("base_sha256"),
                        joined(F.col("finds")).alias("spans"))


def run_filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five text filters removes in every order of them: part,
    filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley."""
    run = RunTables(spark, "filters")
    fails = run.fixed(failed_filters(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"), run), "fails")
    run.drop("shards", "rows")
    return filter_interactions(fails)


def run_benchmark_decontamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in documents: doc_id, n_words, n_hit, n_items,
    items_sha256, contaminated."""
    found = benchmark_spans(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"), RunTables(spark, "decontamination"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def run_dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle proof of every document, and whether a copy in which a fifth of
    the texts is lower-cased still passes: doc_id, leaf, subroot, root,
    proof_sha256, folded_root, verified."""
    docs = table(spark, base_dir, "documents")
    digest = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("digest"),
                         F.when(held_out(), digest(lowered)).alias("tampered"))
    run = RunTables(spark, "manifest")
    manifest = build_manifest(leaves, run)
    shown = F.coalesce("leaf.tampered", "leaf.digest")
    return (proofs(manifest, run).withColumn("root", F.lit(manifest.root).cast("string")).withColumn("folded_root", folded(shown, F.col("path")))
            .select("leaf.doc_id", F.col("leaf.digest").alias("leaf"), "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
