"""Parse index constituents from fetched HTML pages."""

from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql.functions import udf

from barcast.schemas import COMPANY_COLUMNS, SCHEMAS


class _FirstTableBodyParser(HTMLParser):
    """Collects the non-blank text nodes of each row in a page's first ``tbody``.

    ``_open_rows`` is a stack with one entry for the table body and one per open nested table.
    """

    def __init__(self) -> None:
        super().__init__()
        self.rows: list[list[str]] = []
        self._open_rows: list[list[str] | None] = []
        self._body_seen = False
        self._pieces: list[str] = []

    def handle_data(self, data: str) -> None:
        if self.cdata_elem not in ("script", "style"):
            self._pieces.append(data)

    def handle_comment(self, data: str) -> None:
        self._end_text()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, like a browser. The base class raises on unknown types."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._end_text()
        if (tag == "tbody" and not self._body_seen) or (
            tag == "table" and self._open_rows
        ):
            self._body_seen = True
            self._open_rows.append(None)
        elif tag == "tr" and self._open_rows:
            self.rows.append([])
            self._open_rows[-1] = self.rows[-1]
        elif tag in ("tbody", "thead", "tfoot") and len(self._open_rows) == 1:
            self._open_rows.pop()

    def handle_endtag(self, tag: str) -> None:
        self._end_text()
        if not self._open_rows:
            return
        if tag == "tr":
            self._open_rows[-1] = None
        elif tag == "table" or (tag == "tbody" and len(self._open_rows) == 1):
            self._open_rows.pop()

    def close(self) -> None:
        super().close()
        self._end_text()

    def _end_text(self) -> None:
        text = "".join(self._pieces).strip()
        self._pieces.clear()
        for row in self._open_rows:
            if text and row is not None:
                row.append(text)


def _parse_member_rows(html: str | None) -> list[dict[str, str]]:
    parser = _FirstTableBodyParser()
    parser.feed(html or "")
    parser.close()
    return [dict(zip(COMPANY_COLUMNS, row)) for row in parser.rows[1:]]


def extract_page_members(html: Column | str) -> Column:
    """Extract an array of companies from a page's first table body, skipping the header row.

    A row's first three text nodes are its symbol, name and sector, regardless of cell boundaries;
    missing values are null. Spark has no HTML parser, so this uses an Arrow-optimized Python UDF.
    """
    parse_members_udf = udf(
        _parse_member_rows, f"array<struct<{SCHEMAS['companies']}>>", useArrow=True
    )
    return parse_members_udf(html)
