"""End-to-end test that validates the output of the document-building jobs on the sample export."""

from pyspark.sql import functions as F

from phreatic.catalog import JOBS
from phreatic.operators import validation
from phreatic.operators.faults import has_errors
from phreatic.schemas.documents import ENVELOPE
from tests.support import data_dir, records

TASK_BUILDER_JOBS = [
    "deliver_level_additions",
    "register_wells_from_sheet",
    "well_event_documents",
    "tube_event_documents",
    "network_registrations",
    "network_event_documents",
    "sample_reports",
]


def test_queued_tasks_are_valid_and_leave_no_pending_deliveries_once_completed(
    spark, workspace
):
    def run_job(job_name: str):
        return JOBS[job_name](spark, data_dir("sf0.001"), workspace.out_dir)

    for job_name in TASK_BUILDER_JOBS:
        run_job(job_name)
    payload_fields = [*ENVELOPE.fields, "metadata", "sourcedocument_data"]
    queued_df = (
        workspace.outbox()
        .read()
        .select(
            "task_id", F.json_tuple("payload", *payload_fields).alias(*payload_fields)
        )
    )

    assert {row["bro_domain"] for row in records(queued_df.select("bro_domain"))} == {
        "GLD",
        "GMW",
        "GMN",
        "GAR",
    }
    assert validation.validate_envelopes(queued_df).filter(has_errors()).isEmpty()
    assert validation.validate_documents(queued_df).filter(has_errors()).isEmpty()

    response_exprs = [
        "task_id AS uuid",
        "'COMPLETED' AS status",
        "get_json_object(metadata, '$.broId') AS bro_id",
    ]
    workspace.publish(
        "upload_tasks", queued_df.selectExpr(*payload_fields, *response_exprs)
    )
    assert run_job("resume_level_delivery").isEmpty()
