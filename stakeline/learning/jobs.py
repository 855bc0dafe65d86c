"""Jobs that train a model, save it under models/ and write its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from stakeline.learning import person_linkage, takeover_risk
from stakeline.operators.holdings import clean_holdings
from stakeline.plans.run import Run, job
from stakeline.sources.scratch import materialize


@job
def takeover_risk_model(run: Run) -> DataFrame:
    """Train on the second-to-last year, score the last year and record evaluation metrics."""
    study, year = run.study, col("income_year")
    test_year = max(study.settings.income_years)
    study.keep("refined_control_chain", "refined_nodes")
    cases_df = takeover_risk.build_risk_cases(
        study.refined_control_chain, study.refined_nodes, study.entity_snapshot
    )
    cases_df = materialize(
        cases_df.filter(year.between(test_year - 1, test_year)), "risk_cases"
    )

    model = takeover_risk.fit_risk_model(cases_df.filter(year == test_year - 1))
    run.store.publish("models/takeover_risk", model.save)

    scored_df = takeover_risk.score_cases(model, cases_df.filter(year == test_year))
    output_columns = ["company_id", "became_foreign", "prior_foreign_block", "risk"]
    scored_df = run.store.write("takeover_risk", scored_df.select(output_columns))
    run.audit(
        takeover_risk_quality=scored_df.agg(
            count("*").alias("cases"),
            avg(col("became_foreign").cast("int")).alias("observed_rate"),
            avg("risk").alias("mean_risk"),
            lit(takeover_risk.area_under_roc(scored_df)).alias("area_under_roc"),
        )
    )
    return scored_df


@job
def learned_person_linkage(run: Run) -> DataFrame:
    """Run record linkage on the personal holdings of all years to assign person ids."""
    holdings_df = clean_holdings(run.study.registers.holdings(), "postal_place")
    linkage = person_linkage.link_persons(holdings_df, settings=run.study.settings)
    if linkage.model:
        run.store.publish("models/person_linkage", linkage.model.save)
    return run.store.write("personal_holdings", linkage.holdings, by_year=True)
