"""Topic clusters and intent tags of community posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tejado.functions.sentiment import topics

# Words (lower-case, accents kept) that signal each intent in a post's title, text or keywords.
INTENT_WORDS = {
    "buy": ["comprar", "compra", "compro", "adquirir", "busco casa", "buying"],
    "sell": ["vender", "venta", "vendo", "selling", "traspaso"],
    "rent": ["renta", "rentar", "alquiler", "arrendar", "arrendamiento", "renting", "inquilino"],
    "finance": ["crédito", "credito", "hipoteca", "hipotecario", "infonavit", "fovissste", "enganche", "tasa",
                "préstamo", "subsidio", "mensualidad"],
    "legal": ["escrituras", "escritura", "notario", "predial", "gravamen", "legal", "testamento", "avalúo",
              "regularizar", "juicio"],
    "investment": ["invertir", "inversión", "inversion", "plusvalía", "plusvalia", "rendimiento", "preventa",
                   "remate"],
}
INTENT_ORDER = ["buy", "sell", "rent", "finance", "legal", "investment"]
# transaction_context values (trimmed, lower-cased) and the intent they state.
CONTEXT_INTENT = {"buying": "buy", "compra": "buy", "selling": "sell", "venta": "sell", "renting": "rent",
                  "renta": "rent"}


def intent_classification(posts: DataFrame) -> DataFrame:
    """One intent per post (buy, sell, rent, finance, legal, investment) with a confidence in [0, 1].

    Each intent scores the number of its signal words found as whole words in
    the lower-cased title, text and keywords, plus two for a matching transaction context.
    The best score wins (ties in the fixed intent order); confidence is its
    share of all scores.  A post with no signal has a NULL intent at confidence 0.
    Everything is Spark column arithmetic, evaluated in whole-stage code.
    """
    text = F.lower(F.concat_ws(" ", F.col("title"), F.col("content"),
                               F.array_join(F.coalesce(F.col("extracted_keywords"), F.array()), " ")))
    text = F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    ctx = F.lower(F.trim(F.col("transaction_context")))
    scores = {}
    for intent in INTENT_ORDER:
        s = F.lit(0)
        for word in INTENT_WORDS[intent]:
            s = s + F.when(text.contains(f" {word} "), 1).otherwise(0)
        ctx_words = [k for k, v in CONTEXT_INTENT.items() if v == intent]
        if ctx_words:
            s = s + F.when(ctx.isin(*ctx_words), 2).otherwise(0)
        scores[intent] = s
    scored = posts.select("id", "content_id", *[v.alias(f"_s_{k}") for k, v in scores.items()])
    total = sum((F.col(f"_s_{k}") for k in INTENT_ORDER), F.lit(0))
    best = F.greatest(*[F.col(f"_s_{k}") for k in INTENT_ORDER])
    choice = F.lit(None).cast("string")
    for k in reversed(INTENT_ORDER):
        choice = F.when((best > 0) & (F.col(f"_s_{k}") == best), F.lit(k)).otherwise(choice)
    return scored.select("id", "content_id", choice.alias("intent"),
                         F.coalesce(F.try_divide(best.cast("double"), total.cast("double")), F.lit(0.0)).alias("confidence"))


def topic_clusters(posts: DataFrame, k: int = 6, top_n: int = 5, seed: int = 7) -> DataFrame:
    """k (5 to 7) topic clusters of posts by their keywords, with top keywords and mention counts.

    Keywords are hashed into a fixed number of features, so rare ones count
    too, and posts are clustered by MLlib k-means.  Posts without keywords
    have a row of their own, cluster -1 without top keywords.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import HashingTF, Normalizer

    if not 5 <= k <= 7:
        raise ValueError("k must be between 5 and 7")
    tagged = posts.select("id", F.coalesce(topics(F.col("extracted_keywords")), F.array()).alias("topics"))
    vec = HashingTF(inputCol="topics", outputCol="counts", binary=True).transform(tagged.filter(F.size("topics") > 0))
    vec = Normalizer(inputCol="counts", outputCol="features").transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    assigned = model.transform(vec).select("id", "cluster", "topics").unionByName(
        tagged.filter(F.size("topics") == 0).select("id", F.lit(-1).alias("cluster"), "topics"))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("mentions"))
    kw = assigned.select("cluster", F.explode("topics").alias("keyword")).groupBy("cluster", "keyword").count()
    w = Window.partitionBy("cluster").orderBy(F.desc("count"), F.asc("keyword"))
    top = (kw.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top_n)
           .groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct(F.col("_r"), F.col("keyword")))).alias("_kw")))
    return (sizes.join(top, "cluster", "left")
            .select(F.col("cluster").cast("int").alias("cluster_id"),
                    F.coalesce(F.transform("_kw", lambda s: s["keyword"]), F.array()).alias("top_keywords"), "mentions")
            .orderBy("cluster_id"))
