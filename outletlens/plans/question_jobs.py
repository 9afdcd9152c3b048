"""Question parsing and sales-drop answers over the question table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outletlens import DEFAULT_AS_OF
from outletlens.operators.questions import explain_drop, question_intent
from outletlens.plans.anomaly_jobs import daily_context
from outletlens.plans.model_jobs import critical_day_causes_job
from outletlens.sources.tables import read_table

ANY_DAY = ("2000-01-01", "2099-12-31")


def question_intent_job(spark, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return question_intent(read_table(spark, base_dir, "questions"), read_table(spark, base_dir, "outlets"), as_of)


def explain_drop_job(spark, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Answers may use any day with orders: each question brings its own period."""
    return explain_drop(question_intent_job(spark, base_dir, as_of), daily_context(spark, base_dir, *ANY_DAY),
                        critical_day_causes_job(spark, base_dir))
