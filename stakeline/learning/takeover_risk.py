"""Predict which companies are likely to come under foreign control next year.

The model is a logistic regression on the previous year's ownership and the company's industry. All
features have low cardinality, so the cases are pre-aggregated by feature combination in one pass
and the optimiser iterates over that table instead of over individual companies.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log1p, substring, when

from stakeline.operators.holdings import FOREIGN
from stakeline.operators.joins import COMPANY_YEAR_KEY, GROUP_YEAR_KEY, lookup_join
from stakeline.sources.scratch import materialize

FEATURES = [
    "node_kind",
    "top_kind",
    "own_foothold",
    "top_foothold",
    "log_links",
    "industry",
]

# The L2 penalty is equivalent to a normal prior on each coefficient with this standard deviation.
# It shrinks small industries towards the mean, and its effect decreases as the data grow.
PRIOR_STDDEV = 0.3
NUM_HASHED_FEATURES = 4096


def build_risk_cases(
    chain_df: DataFrame, nodes_df: DataFrame, entities_df: DataFrame
) -> DataFrame:
    """Return one row per company and ``income_year`` that started outside foreign control.

    ``became_foreign`` is the label for that year; the features describe the previous year.
    ``chain_df`` and ``nodes_df`` are scanned more than once.
    """
    labels_df = chain_df.select(
        "company_id",
        (col("income_year") - 1).alias("income_year"),
        (col("top_kind") == FOREIGN).alias("became_foreign"),
    )
    group_tops_df = nodes_df.select(*COMPANY_YEAR_KEY, "foreign_block").toDF(
        *GROUP_YEAR_KEY, "top_foreign_block"
    )
    return (
        lookup_join(
            chain_df.filter(col("top_kind") != FOREIGN), group_tops_df, GROUP_YEAR_KEY
        )
        .join(labels_df, COMPANY_YEAR_KEY)
        .join(
            nodes_df.select(*COMPANY_YEAR_KEY, "node_kind", "foreign_block"),
            COMPANY_YEAR_KEY,
        )
        .join(entities_df.select("company_id", "industry_code"), "company_id", "left")
        .select(
            (col("income_year") + 1).alias("income_year"),
            "company_id",
            "became_foreign",
            "group_top",
            col("foreign_block").alias("prior_foreign_block"),
            "node_kind",
            "top_kind",
            _classify_foreign_stake("foreign_block").alias("own_foothold"),
            when(col("depth") > 0, _classify_foreign_stake("top_foreign_block")).alias(
                "top_foothold"
            ),
            # Deeper control chains have more parent companies that could be sold.
            log1p("depth").alias("log_links"),
            substring("industry_code", 1, 2).alias("industry"),
        )
    )


def _classify_foreign_stake(stake_column: str) -> Column:
    stake = col(stake_column)
    return (
        when(stake >= 0.1, "strategic").when(stake > 0, "portfolio").otherwise("none")
    )


def fit_risk_model(cases_df: DataFrame) -> PipelineModel:
    """Fit the model to one year's cases. ``cases_df`` is scanned more than once.

    A group is sold as a whole, so its members share a total sample weight of one; otherwise a
    single large group would dominate the fit. The weights of each class are then rescaled to sum
    to its case count, so that predicted risks stay calibrated to the observed rate.
    """
    group_sizes_df = cases_df.groupBy(GROUP_YEAR_KEY).agg(count("*").alias("members"))
    # Decimal sums do not depend on row order, which keeps the fit deterministic.
    weight = F.sum((1 / col("members")).cast("decimal(20, 15)")).cast("double")
    aggregated_df = materialize(
        lookup_join(cases_df, group_sizes_df, GROUP_YEAR_KEY)
        .groupBy(*FEATURES, col("became_foreign").cast("int").alias("label"))
        .agg(count("*").alias("cases"), weight.alias("weight")),
        "risk_cells",
    )
    case_count = aggregated_df.agg(F.sum("cases")).first()[0]
    if not case_count:
        raise ValueError("there are no cases to learn from")
    class_scales_df = aggregated_df.groupBy("label").agg(
        (F.sum("cases") / F.sum("weight")).alias("scale")
    )
    weighted_df = aggregated_df.join(class_scales_df, "label").withColumn(
        "weight", col("weight") * col("scale")
    )
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        standardization=False,
        regParam=1 / (PRIOR_STDDEV**2 * case_count),
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_df)


def score_cases(model: PipelineModel, cases_df: DataFrame) -> DataFrame:
    """Add ``risk``: the predicted probability of coming under foreign control."""
    risk = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(cases_df).select(*cases_df.columns, risk.alias("risk"))


def area_under_roc(scored_df: DataFrame, score_column: str = "risk") -> float:
    """Return the ROC AUC of ``score_column`` against the ``became_foreign`` label."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_column, numBins=0)
    return evaluator.evaluate(
        scored_df.withColumn("label", col("became_foreign").cast("double"))
    )
