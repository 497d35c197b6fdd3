"""Select the plan-change requests that the next run will process."""

from datetime import datetime

from pyspark.sql import DataFrame

from subtally.billing.plan_changes import is_ready_to_process
from subtally.operators.joins import skew_safe_join
from subtally.schema import BIGINT, define_table
from subtally.sources.books import Books

# Process each request only once: re-evaluating it against the updated plan may change the outcome.
DECIDED_PLAN_CHANGES = define_table(
    "decided_plan_changes", ["request_id"], request_id=BIGINT
)


def get_pending_plan_changes(
    books: Books, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the requests that are ready to process and not yet recorded as decided in ``books``."""
    decided = books.read_or_empty(DECIDED_PLAN_CHANGES)
    return skew_safe_join(
        requests.where(is_ready_to_process(as_of)), decided, "request_id", "left_anti"
    )
