"""Models fitted on the flow and listing tables.

The gravity model is ordinary least squares with three coefficients; it needs
only the sums of products of the centred variables, which one aggregate
computes, so the fit is a single pass whatever the number of routes.

The category model is multinomial naive Bayes over title and company tokens.
Training is a grouped count of (token, category); prediction joins each
unlabelled listing's tokens to the token table and sums log probabilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gravity_model_fit(flows: DataFrame) -> DataFrame:
    """ln(migrants) = b0 + b1 ln(1 + dest openings) + b2 ln(1 + origin openings), by OLS."""
    rows = (flows.filter((F.col("migrants") > 0) & (F.col("origin") != F.col("destination")))
            .select(F.log("migrants").alias("y"), F.log1p("dest_job_openings").alias("x1"),
                    F.log1p("origin_job_openings").alias("x2")))
    means = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("my"), F.avg("x1").alias("m1"),
                     F.avg("x2").alias("m2"))
    # Centre on the means (a one-row global aggregate) before summing products, for stability.
    c = rows.crossJoin(F.broadcast(means)).select(
        (F.col("y") - F.col("my")).alias("dy"), (F.col("x1") - F.col("m1")).alias("d1"),
        (F.col("x2") - F.col("m2")).alias("d2"))
    sums = c.agg(
        F.sum(F.col("d1") * F.col("d1")).alias("s11"), F.sum(F.col("d2") * F.col("d2")).alias("s22"),
        F.sum(F.col("d1") * F.col("d2")).alias("s12"), F.sum(F.col("d1") * F.col("dy")).alias("s1y"),
        F.sum(F.col("d2") * F.col("dy")).alias("s2y"), F.sum(F.col("dy") * F.col("dy")).alias("syy"))
    s = sums.crossJoin(means)
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    full_rank = F.coalesce((F.col("n") >= 3) & (F.col("s11") > 0) & (F.col("s22") > 0)
                           & (det > F.lit(1e-12) * F.col("s11") * F.col("s22")), F.lit(False))
    b1 = F.try_divide(F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y"), det)
    b2 = F.try_divide(F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y"), det)
    fitted = s.select("n", "my", "m1", "m2", "syy", "s1y", "s2y", full_rank.alias("ok"),
                      b1.alias("b1"), b2.alias("b2"))
    b0 = F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    r2 = F.try_divide(F.col("b1") * F.col("s1y") + F.col("b2") * F.col("s2y"), F.col("syy"))
    return fitted.select(F.col("n").cast("bigint").alias("n"),
                         F.when(F.col("ok"), b0).alias("b0"), F.when(F.col("ok"), F.col("b1")).alias("b1"),
                         F.when(F.col("ok"), F.col("b2")).alias("b2"), F.when(F.col("ok"), r2).alias("r2"))


UNLABELLED = ["Other"]
_TOKEN_SPLIT = r"[^\p{L}\p{Nd}]+"


def _tokens(df: DataFrame) -> DataFrame:
    text = F.lower(F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("company", F.lit(""))))
    return df.withColumn("token", F.explode(F.array_distinct(F.split(text, _TOKEN_SPLIT)))) \
        .filter(F.col("token") != "")


def is_labelled(category) -> F.Column:
    return category.isNotNull() & ~category.isin(UNLABELLED)


def train_category_model(labelled: DataFrame, alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Log-prior per category and log-likelihood per (token, category), with add-alpha smoothing."""
    priors = labelled.groupBy("category").agg(F.count(F.lit(1)).alias("docs"))
    total_docs = priors.agg(F.sum("docs").alias("all"))
    priors = priors.crossJoin(F.broadcast(total_docs)).select(
        "category", F.log(F.col("docs") / F.col("all")).alias("log_prior"))
    tc = _tokens(labelled).groupBy("token", "category").agg(F.count(F.lit(1)).alias("tc"))
    cat_tokens = tc.groupBy("category").agg(F.sum("tc").alias("ct"))
    vocab = tc.select("token").distinct().agg(F.count(F.lit(1)).alias("v"))
    denom = cat_tokens.crossJoin(F.broadcast(vocab)).select(
        "category", (F.col("ct") + F.lit(alpha) * F.col("v")).alias("denom"))
    likelihood = tc.join(denom, "category").select(
        "token", "category", F.log((F.col("tc") + F.lit(alpha)) / F.col("denom")).alias("ll"))
    unseen = denom.select("category", F.log(F.lit(alpha) / F.col("denom")).alias("ll_unseen"))
    return priors.join(unseen, "category"), likelihood


def predict_category(model: tuple[DataFrame, DataFrame], rows: DataFrame,
                     key: list[str]) -> DataFrame:
    """The most probable category for each row, and its posterior over all categories.

    A row's score for a category is its log-prior plus the smoothed log-likelihood of
    each of the row's tokens. Only the categories that share a token with the row are
    joined to it; the others differ by the number of tokens alone and are scored from the
    list of categories. Equal scores go to the first category in code-point order.
    """
    priors, likelihood = model
    toks = _tokens(rows.select(*key, "title", "company")).select(*key, "token")
    n_tok = toks.groupBy(*key).agg(F.count(F.lit(1)).alias("n_tok"))
    gains = likelihood.join(priors.select("category", "ll_unseen"), "category") \
        .select("token", "category", (F.col("ll") - F.col("ll_unseen")).alias("gain"))
    seen = (toks.join(gains, "token").groupBy(*key, "category").agg(F.sum("gain").alias("gain"))
            .groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("category", "gain"))).alias("gains")))
    # One row that lists the categories; it is joined to each row, not multiplied with it.
    every = priors.agg(F.sort_array(F.collect_list(F.struct("category", "log_prior", "ll_unseen"))).alias("every"))
    scores = F.transform("every", lambda c: c["log_prior"] + F.col("n_tok") * c["ll_unseen"]
                         + F.coalesce(F.try_element_at("gains", c["category"]), F.lit(0.0)))
    top = F.array_max("scores")
    return (rows.select(*key).distinct().join(n_tok, key, "left").join(seen, key, "left").fillna(0, ["n_tok"])
            .crossJoin(every).where(F.size("every") > 0).withColumn("scores", scores)
            .select(*key, F.get("every", F.array_position("scores", top).cast("int") - 1)["category"]
                    .alias("predicted_category"),
                    (1 / F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s - top))).alias("posterior")))


def category_from_title(listings: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Predict a category for listings whose category is 'Other' or null, from labelled ones."""
    labelled = listings.filter(is_labelled(F.col("category")))
    todo = listings.filter(~is_labelled(F.col("category")) | F.col("category").isNull())
    key = ["fetch_id", "pos"]
    pred = predict_category(train_category_model(labelled, alpha), todo, key)
    return (todo.select(*key, "listing_id", "state", "title", "company", "category")
            .join(pred, key, "left"))
