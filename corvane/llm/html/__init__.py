"""Extract the visible text of web pages, laid out as a text browser would render it."""

import pyarrow as pa
from pyspark.sql import DataFrame

from corvane.llm.html.layout import render
from corvane.llm.html.tree import parse
from corvane.llm.support.batches import (
    Fields,
    get_batch_bytes,
    apply_text_udf,
    with_struct_fields,
)


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add each page's ``title`` and visible ``text``, including menus and footers.

    Blocks start new lines, paragraphs are separated by blank lines, list items get markers and
    indentation, and table cells are aligned in columns. Visibility is determined by tags,
    attributes and inline styles; style sheets and scripts are not evaluated.

    Malformed markup is repaired and never raises. The text is null for a null page and empty for a
    page with no visible content. The title is null if the page has none.
    """
    max_batch_bytes = get_batch_bytes(pages.sparkSession)
    return with_struct_fields(
        pages,
        apply_text_udf(
            column, _extract_page_fields, "title string, text string", max_batch_bytes
        ),
    )


def _extract_page_fields(pages: pa.Array) -> Fields:
    titles, texts = [], []
    for source in pages.to_pylist():
        title, body = parse(source or "")
        titles.append(title)
        texts.append(None if source is None else render(body))
    return {"title": titles, "text": texts}
