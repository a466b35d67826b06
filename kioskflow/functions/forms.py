"""Page counts for printed forms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kioskflow.rules import Form


def count_form_pages(form: Form, row_count: Column, form_ids: Column) -> Column:
    """Count the pages needed for `row_count` rows, or 0 if the manifest's `form_ids` omit the form.

    Forms with a cover page list shipments, and repeat them each time the form is requested.
    Other forms list distinct trips or locations, so duplicate requests have no effect.
    """
    request_count = F.array_size(form_ids) - F.array_size(
        F.array_remove(form_ids, form.form_id)
    )
    if form.cover_rows is None:
        pages = F.ceil(row_count / form.rows_per_page)
    else:
        overflow_rows = F.greatest(
            row_count * request_count - form.cover_rows, F.lit(0)
        )
        pages = 1 + F.ceil(overflow_rows / form.rows_per_page)
    return F.when(request_count > 0, pages).otherwise(0)
