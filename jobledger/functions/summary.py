"""Build the run summary message returned to senders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each count column to its (non-zero, zero) messages. Existing senders depend on this wording.
SUMMARY_TEMPLATES = {
    "jobs_inserted": ("Inserted jobs %s rows.", "Not insert jobs."),
    "jobs_modified": ("Modified jobs %s rows.", "Not modify jobs."),
    "posted_inserted": ("Inserted postedjobs %s rows.", "Not insert postedjobs."),
    "posted_modified": ("Modified postedjobs %s rows.", "Not modify postedjobs."),
}
IGNORED_NOTICE = "Please give me an order."


def run_summary() -> Column:
    """Build the summary from `status` and the four counts; null unless applied or ignored.

    A null count means that the stage did not run, so its message is omitted.
    """
    message_exprs = ", ".join(
        f"CASE WHEN {count_col} > 0 THEN format_string('{template}', {count_col})"
        f" WHEN {count_col} = 0 THEN '{zero_message}' END"
        for count_col, (template, zero_message) in SUMMARY_TEMPLATES.items()
    )
    return F.expr(
        f"CASE status WHEN 'applied' THEN concat_ws('', {message_exprs})"
        f" WHEN 'ignored' THEN '{IGNORED_NOTICE}' END"
    )
