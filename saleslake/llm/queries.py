"""Each text operator over whole tables, with the parameters meant for production."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import bpe, clustering, conversation_repair, jaccard, katz, license_scan, mixture, quality_model, rule_ledger, secret_scan, token_attribution, vector_search
from saleslake.llm.text import written


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(n: int) -> F.Column:
    """The remainder by which documents are put into folds; 0 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n, F.lit(0))


def katz_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is under a backoff model of up to three words, learned from nine tenths of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", (_fold(10) == 0).alias("held_out"), "text")
    return katz.score_texts(docs, order=3)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document by a model that learns from two thirds of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality_model.train(docs, labels.where(_fold(3) != 1))
    scored = quality_model.score(docs.select("doc_id", "text"), model, keep_text=False)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the standard policy's verdict for each document."""
    judged = rule_ledger.apply_policy(rule_ledger.ledger(_table(spark, folder, "documents")))
    measured = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*measured, "n_lines", "n_upper", "failed")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and digests of the places to compare runs by.

    A place is the whole match, so that of an assigned value begins with the name.
    """
    found = secret_scan.scan(_table(spark, folder, "documents").select("doc_id", "text"))
    rank = lambda kind: F.array_position(F.array(*[F.lit(k) for k in secret_scan.KINDS]), kind)
    places = F.transform("secrets", lambda s: F.struct(s["match_start"].alias("start"), rank(s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    found = found.select("doc_id", F.array_sort(places).alias("secrets"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    vectors = vector_search.usable(_table(spark, folder, "embeddings"))
    return vector_search.search(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text that they decode to."""
    encoded = bpe.decode(bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), keep_text=False))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 80 % of their five-word sequences, directly or through others, and with how many each does."""
    return jaccard.link(_table(spark, folder, "documents").select("doc_id", "text"), count_links=True)


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each line of each document takes when the document is encoded whole."""
    return token_attribution.tokens_by_section(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture with target weights takes of each document."""
    sizes = written(mixture.sized(_table(spark, folder, "documents")).select("doc_id", "source", "size"), "sizes")
    return mixture.mix(sizes).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector, how far it lies from its centroid, and how tight the clusters are."""
    clusters, centroids = clustering.cluster(_table(spark, folder, "embeddings"))
    spread = {r.cluster: r.inertia for r in clusters.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}  # a row per centroid
    of_cluster = lambda values, kind: F.get(F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>"), F.col("cluster"))
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return clusters.select(
        "vec_id", "cluster", "distance", of_cluster([spread.get(i) for i in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(sum(v or 0 for v in spread.values())).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"),
    )


def conversation_audits(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, its cheapest repair, and a digest of the result."""
    reports = written(conversation_repair.diagnose(turns, conversations), "conversation-reports")
    digests = conversation_repair.digests(conversation_repair.apply_edits(turns, reports)).withColumnRenamed("conv_id", "id")
    found = reports.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left")
    return found.select(*reports.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which license notices each document holds, and where the three common phrases stand."""
    found = license_scan.scan(_table(spark, folder, "documents"))
    phrases = F.filter("notices", lambda n: n["notice"] < len(license_scan.PHRASES))
    starts = F.transform(phrases, lambda n: n["start"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"),
    )
