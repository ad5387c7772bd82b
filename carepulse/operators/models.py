"""Pressure profiles and the pressure model, on Spark MLlib.

The modelled tables hold one row per municipality or facility, so they are
small next to the admissions; they are still handled as DataFrames end to
end: feature statistics are Spark aggregates, k-means and the random
forest are MLlib estimators, and the held-out split is a seeded hash order
that does not depend on partitioning or row order.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.rounding import mean_decimal_half_up
from carepulse.operators.ranking import asc, desc_nulls_last, numbered, top_n
from carepulse.sources.tables import workspace

CLUSTER_FEATURES = ["pressure", "beds", "avg_stay_days"]
MODEL_FEATURES = ["avg_stay_days", "facilities", "public_bed_share", "dominant_share"]
SEED = 42

# Profile labels by rank of mean pressure (1 = highest).
HIGH_PRESSURE = "Alta pressão (candidato a enviar pacientes)"
BALANCED = "Equilibrado"
IDLE_CAPACITY = "Capacidade ociosa (pode receber pacientes)"


# Partitions of a modelled table. It is part of the fit: the forest samples rows by partition, so the number stays the
# same whatever the table's size. Tables have a row per municipality or facility, which few partitions carry.
MODEL_PARTITIONS = 4


def laid_out(df: DataFrame, key: str, partitions: int = MODEL_PARTITIONS) -> DataFrame:
    """The rows dealt and sorted by key and written to the checkpoint folder, so every fit sees the same layout."""
    workspace(df.sparkSession)
    return df.repartition(partitions, key).sortWithinPartitions(key).checkpoint()


def feature_stats(df: DataFrame, features: list[str]):
    """One row: each feature's mean and population standard deviation."""
    return df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in features],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in features],
    ).first()


def with_z(df: DataFrame, features: list[str], stats, prefix: str = "z_") -> DataFrame:
    """Add z-scores of ``features`` from precomputed statistics; a constant feature becomes 0."""
    out = df
    for c in features:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or sd is None or sd == 0 or math.isnan(sd):
            z = F.lit(0.0)
        else:
            z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)
        out = out.withColumn(f"{prefix}{c}", z)
    return out


def standardized(df: DataFrame, features: list[str], prefix: str = "z_") -> DataFrame:
    """Add z-scores of ``features``: mean removed, divided by the population standard deviation.

    A constant feature becomes 0. The means and deviations are one Spark
    aggregate; its single row is read back and applied as literals.
    """
    return with_z(df, features, feature_stats(df, features), prefix)


def complete_cluster_rows(extended: DataFrame) -> DataFrame:
    """Flagship rows with all three clustering features present."""
    return extended.filter(
        F.col("pressure").isNotNull() & F.col("beds").isNotNull() & F.col("avg_stay_days").isNotNull()
    )


def standardize_features(extended: DataFrame) -> DataFrame:
    """z-scores of pressure, beds and mean stay over the complete municipality rows."""
    z = standardized(complete_cluster_rows(extended), CLUSTER_FEATURES)
    return z.select("municipality_id", *[f"z_{c}" for c in CLUSTER_FEATURES])


def profile_label(rank_col: str = "profile_rank"):
    r = F.col(rank_col)
    return (
        F.when(r == 1, F.lit(HIGH_PRESSURE))
        .when(r == 2, F.lit(BALANCED))
        .when(r == 3, F.lit(IDLE_CAPACITY))
        .otherwise(F.concat(F.lit("Grupo "), r.cast("string")))
    )


def kmeans_profiles(
    df: DataFrame, features: list[str], key: str, k: int = 3, starts: int = 10, seed: int = SEED
) -> DataFrame:
    """Cluster rows on standardized ``features``; add cluster, profile_rank and profile.

    k-means is fitted ``starts`` times with seeds seed, seed+1, ... and the
    fit with the lowest within-cluster sum of squares is kept. Profiles are
    ranked by the unweighted mean of their members' unscaled pressure.
    """
    if not 2 <= k <= 6:
        raise ValueError("k must lie between 2 and 6")
    rows = laid_out(df, key)
    stats = feature_stats(rows, features)
    z = with_z(rows, features, stats, prefix="_z_")
    assembled = VectorAssembler(inputCols=[f"_z_{c}" for c in features], outputCol="_features").transform(z).cache()

    def fit(i: int):
        est = KMeans(k=k, seed=seed + i, featuresCol="_features", predictionCol="_cluster", maxIter=100, tol=1e-9)
        model = est.fit(assembled)
        return model.summary.trainingCost, i, model

    # The starts are independent Spark jobs over the same cached input; they
    # are submitted together so the cluster runs them side by side.
    with ThreadPoolExecutor(max_workers=min(starts, 8)) as pool:
        fits = list(pool.map(fit, range(starts)))
    best_model = min(fits, key=lambda f: (f[0], f[1]))[2]
    clustered = best_model.transform(assembled).withColumn("cluster", F.col("_cluster").cast("int"))
    ranks = clustered.groupBy("cluster").agg(F.avg("pressure").alias("_mean_pressure"))
    ranks = ranks.select(
        "cluster",
        F.row_number().over(Window.orderBy(F.col("_mean_pressure").desc(), F.col("cluster").asc())).alias(
            "profile_rank"
        ),
    )
    out = clustered.join(ranks, "cluster").withColumn("profile", profile_label())
    # Write the small result to the checkpoint folder so the cached input can be released.
    result = out.drop("_features", "_cluster", *[f"_z_{c}" for c in features]).checkpoint()
    assembled.unpersist()
    return result


def cluster_municipalities(extended: DataFrame, k: int = 3) -> DataFrame:
    """Pressure profiles of the municipalities with complete clustering features."""
    out = kmeans_profiles(complete_cluster_rows(extended), CLUSTER_FEATURES, "municipality_id", k=k)
    return out.select(
        "municipality_id",
        "pressure",
        "beds",
        "avg_stay_days",
        "cluster",
        F.col("profile_rank").cast("int").alias("profile_rank"),
        "profile",
    )


def cluster_facilities(facility_pressure: DataFrame, k: int = 3) -> DataFrame:
    """Pressure profiles of the facilities with beds; missing features are taken as 0."""
    filled = facility_pressure.select(
        "*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_f_{c}") for c in CLUSTER_FEATURES]
    )
    out = kmeans_profiles(filled, [f"_f_{c}" for c in CLUSTER_FEATURES], "facility_id", k=k)
    return out.select(
        "facility_id",
        "admissions",
        "avg_stay_days",
        "facility_name",
        "municipality_name",
        "beds",
        "public_beds",
        "pressure",
        "cluster",
        F.col("profile_rank").cast("int").alias("profile_rank"),
        "profile",
    )


def profile_summary(clusters: DataFrame) -> DataFrame:
    """Members and mean pressure, beds and stay of each profile."""
    return (
        clusters.groupBy("profile", "profile_rank")
        .agg(
            F.count(F.lit(1)).alias("members"),
            mean_decimal_half_up("pressure", 1).alias("mean_pressure"),
            mean_decimal_half_up("beds", 1).alias("mean_beds"),
            mean_decimal_half_up("avg_stay_days", 1).alias("mean_avg_stay_days"),
        )
        .orderBy("profile_rank")
    )


def with_names(clusters: DataFrame, extended: DataFrame) -> DataFrame:
    return clusters.join(extended.select("municipality_id", "municipality_name"), "municipality_id", "left")


def transfer_candidates(clusters: DataFrame, extended: DataFrame, n: int = 8) -> DataFrame:
    """The n highest-pressure members of the high-pressure profile and the n lowest of the idle one."""
    named = with_names(clusters, extended)
    columns = ["municipality_id", "municipality_name", "pressure", "beds", "avg_stay_days"]
    senders = top_n(
        named.filter(F.lower("profile").contains("alta pressão")),
        [desc_nulls_last("pressure"), asc("municipality_id")],
        n,
        columns,
        name="position",
    ).withColumn("role", F.lit("sender"))
    receivers = top_n(
        named.filter(F.lower("profile").contains("ociosa")),
        [F.col("pressure").asc_nulls_last(), asc("municipality_id")],
        n,
        columns,
        name="position",
    ).withColumn("role", F.lit("receiver"))
    return senders.unionByName(receivers).select(
        "role", F.col("position").cast("int").alias("position"), *columns
    )


def profile_members(clusters: DataFrame, extended: DataFrame, text: str) -> DataFrame:
    """Members of the profiles whose label equals or contains ``text``, ignoring case."""
    if not text:
        raise ValueError("the profile text must not be empty")
    wanted = F.lit(text.lower())
    label = F.lower("profile")
    return with_names(clusters, extended).filter((label == wanted) | label.contains(wanted)).select(
        "municipality_id", "municipality_name", "profile", "profile_rank", "pressure", "beds", "avg_stay_days"
    )


def complete_model_rows(base: DataFrame) -> DataFrame:
    """model_base rows with every model feature and the target present."""
    cond = F.col("pressure").isNotNull()
    for c in MODEL_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return base.filter(cond)


def holdout_split(base: DataFrame, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Label each complete row 'test' or 'train': exactly ceil(share * n) test rows, chosen by a seeded hash."""
    rows = complete_model_rows(base).select("municipality_id")
    n = rows.count()
    n_test = math.ceil(round(test_share * n, 9))
    order = [F.xxhash64(F.lit(seed), F.col("municipality_id")).asc(), asc("municipality_id")]
    ranked = numbered(rows, order, ["municipality_id"], name="_pos")
    return ranked.select(
        "municipality_id", F.when(F.col("_pos") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("side")
    )


def target_correlation(base: DataFrame) -> DataFrame:
    """Pearson correlation of each model feature with pressure over all complete rows, with direction."""
    rows = complete_model_rows(base)
    aggs = []
    for c in MODEL_FEATURES:
        x = F.col(c).cast("double")
        y = F.col("pressure").cast("double")
        # covariance over the product of deviations; try_divide gives NULL for a
        # constant column where corr would raise under ANSI mode
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        ok = (F.count(F.lit(1)) >= 2) & (F.stddev_pop(x) > 0) & (F.stddev_pop(y) > 0)
        aggs.append(F.when(ok, r).alias(c))
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in MODEL_FEATURES)
    long = wide.select(F.expr(f"stack({len(MODEL_FEATURES)}, {stack}) as (feature, correlation)"))
    return long.select(
        "feature",
        "correlation",
        F.when(F.col("correlation") > 0, F.lit("aumenta"))
        .when(F.col("correlation").isNotNull(), F.lit("reduz"))
        .alias("direction"),
    )


def _split_rows(base: DataFrame) -> DataFrame:
    rows = complete_model_rows(base)
    return rows.join(holdout_split(base), "municipality_id")


def fit_pressure_model(base: DataFrame, trees: int = 200, depth: int = 6, seed: int = SEED):
    """Fit the random forest on the training side; returns (model, split rows with features)."""
    rows = laid_out(_split_rows(base).withColumn("label", F.col("pressure").cast("double")), "municipality_id")
    data = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features").transform(rows)
    rf = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", seed=seed, labelCol="label", featuresCol="features"
    )
    model = rf.fit(data.filter(F.col("side") == "train"))
    return model, data


def explain_pressure(base: DataFrame) -> DataFrame:
    """Random-forest importance of each feature, its rank, and the correlation direction."""
    model, _ = fit_pressure_model(base)
    importances = [float(v) for v in model.featureImportances.toArray()]
    spark = base.sparkSession
    imp = spark.createDataFrame(list(zip(MODEL_FEATURES, importances)), "feature string, importance double")
    ranked = imp.select(
        "feature",
        "importance",
        F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc())).alias(
            "importance_rank"
        ),
    )
    return ranked.join(target_correlation(base), "feature").select(
        "feature", "importance", F.col("importance_rank").cast("int").alias("importance_rank"), "correlation", "direction"
    )


def _predicted(base: DataFrame) -> DataFrame:
    """Side, actual and predicted pressure of every complete municipality."""
    model, data = fit_pressure_model(base)
    return model.transform(data).select(
        "municipality_id", "side", F.col("pressure").alias("actual"), F.col("prediction").alias("predicted")
    )


def pressure_predictions(base: DataFrame) -> DataFrame:
    """Actual and predicted pressure of the held-out municipalities."""
    return _predicted(base).filter(F.col("side") == "test").drop("side")


def pressure_model_metrics(base: DataFrame) -> DataFrame:
    """R squared and mean absolute error on the held-out side, with both side sizes."""
    held_out = F.col("side") == "test"
    actual = F.when(held_out, F.col("actual").cast("double"))
    error = F.when(held_out, F.col("actual") - F.col("predicted"))
    quality = _predicted(base).agg(
        F.count(F.when(~held_out, 1)).alias("train_rows"),
        F.count(F.when(held_out, 1)).alias("test_rows"),
        F.sum(error * error).alias("ss_res"),
        (F.var_pop(actual) * F.count(actual)).alias("ss_tot"),
        F.avg(F.abs(error)).alias("mae"),
        F.max(actual).alias("hi"),
        F.min(actual).alias("lo"),
    )
    r2 = F.when(F.col("hi") > F.col("lo"), 1 - F.col("ss_res") / F.col("ss_tot"))
    return quality.select("train_rows", "test_rows", r2.alias("r2"), "mae")
