"""Refresh the audit of screenings with invalid feature lists."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.functions.times import business_date
from showtally.functions.titles import FORMATS, LANGUAGES
from showtally.jobs.ordering import check_and_record_export
from showtally.operators.audits import feature_audit
from showtally.operators.exports import identify_export
from showtally.sources.inputs import Inputs
from showtally.sources.store import ReportStore


def refresh_feature_audit(
    export: DataFrame,
    inputs: Inputs,
    target: str,
    formats: Mapping[str, str] = FORMATS,
    languages: Collection[str] = LANGUAGES,
    force: bool = False,
) -> None:
    """Overwrite the audit table with all invalid screenings in the export, including those with a null start time.

    An export older than one already loaded is skipped unless ``force`` is set.
    """
    export_id = identify_export(export)
    store = ReportStore(inputs.spark, target)
    audit_df = feature_audit(export, inputs.check("venues").venues, formats, languages)
    if check_and_record_export(store, "audit", export_id, force):
        date_cols = {
            "op_date": business_date("session_ts"),
            "fetch_date": F.lit(export_id.fetched_at.date()),
        }
        store["feature_audit"].overwrite(audit_df.withColumns(date_cols))
