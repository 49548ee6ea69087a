"""Executor-side reader of the player-count table in an HTML page.

This is the one step that runs Python on the executors: a UDF that walks
each page once with the standard library's ``html.parser``, and reads rows
of plain cells with a regular expression instead. It only extracts structure
-- the cells of each row of the first ``common-table`` table's first
``tbody`` -- and leaves every rule about labels, numbers and outcomes to
Spark expressions.

Everything the UDF needs is defined inside :func:`_reader`, so the
function ships to the workers by value and needs no package on their path.
"""


from pyspark.sql import types as T

# Result of reading one page: status is 'ok', 'no_table' (no table whose
# class list holds common-table) or 'no_tbody' (that table has no tbody);
# rows holds each tr's td texts, in order.
TABLE_TYPE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
])


def read_first_table(html: str | None, table_class: str = "common-table"):
    """(status, rows) of the first table whose class list holds ``table_class``.

    Plain-Python form of the reader, for use and testing outside Spark.
    """
    return _reader()(html, table_class)


def _reader():
    import re
    from html.parser import HTMLParser

    # Rows whose cells hold text alone, without entities, and whose tags have plain attributes.
    tag, text = r"""<%s(?:[ \t\r\n]+[A-Za-z-]+="[^"<>&]*")*[ \t\r\n]*>""", "[^<&]*"
    tbody = re.compile(r"<tbody\b[^<>]*>", re.IGNORECASE)
    plain_cell = re.compile(f"{tag % 'td'}({text})</td>")
    plain_row = re.compile(f"{text}{tag % 'tr'}{text}(?:{tag % 'td'}{text}</td>{text})*</tr>")

    class _TableParser(HTMLParser):
        def __init__(self, table_class):
            super().__init__(convert_charrefs=True)
            self.table_class = table_class
            self.depth = 0          # table nesting depth inside the chosen table
            self.state = "seek"     # seek -> table -> tbody -> done
            self.rows = []
            self.row = None
            self.cell = None

        def handle_starttag(self, tag, attrs):
            if self.state == "done":
                return
            if tag == "table":
                if self.state == "seek":
                    classes = (dict(attrs).get("class") or "").split()
                    if self.table_class in classes:
                        self.state = "table"
                        self.depth = 1
                else:
                    self.depth += 1
                return
            if self.state == "table" and tag == "tbody" and self.depth == 1:
                self.state = "tbody"
                return
            if self.state == "tbody" and self.depth == 1:
                if tag == "tr":
                    self._end_row()
                    self.row = []
                elif tag == "td" and self.row is not None:
                    self._end_cell()
                    self.cell = []
                elif tag == "th":
                    self._end_cell()

        def handle_endtag(self, tag):
            if self.state in ("seek", "done"):
                return
            if tag == "table":
                self.depth -= 1
                if self.depth == 0:
                    self._end_row()
                    self.state = "done" if self.state == "tbody" else "no_tbody"
                return
            if self.state == "tbody" and self.depth == 1:
                if tag == "td":
                    self._end_cell()
                elif tag == "tr":
                    self._end_row()
                elif tag == "tbody":
                    self._end_row()
                    self.state = "done"

        def handle_data(self, data):
            if self.cell is not None:
                self.cell.append(data)

        def _end_cell(self):
            if self.cell is not None and self.row is not None:
                self.row.append("".join(self.cell).strip())
            self.cell = None

        def _end_row(self):
            self._end_cell()
            if self.row is not None:
                self.rows.append(self.row)
            self.row = None

    def read(html, table_class="common-table"):
        if not html:
            return "no_table", []
        p, at = _TableParser(table_class), 0
        try:
            for m in tbody.finditer(html):
                p.feed(html[at:m.end()])
                at = m.end()
                if p.state == "tbody":
                    between_rows = p.depth == 1 and p.row is None and not p.rawdata
                    while between_rows and (row := plain_row.match(html, at)):
                        p.rows.append([c.strip() for c in plain_cell.findall(html, at, row.end())])
                        at = row.end()
                    break
            p.feed(html[at:])
            p.close()
        except Exception:
            pass
        if p.state == "seek":
            return "no_table", []
        if p.state in ("table", "no_tbody"):
            return "no_tbody", []
        p._end_row()
        return "ok", p.rows

    return read


def page_reader(table_class: str = "common-table"):
    """A UDF: page text -> struct(status, rows) (see ``TABLE_TYPE``).

    Spark hands it a hundred pages at once, so a worker's memory depends neither on the number of pages nor
    on how many are stored together. An Arrow batch would hold thousands, each of them as text many times over.
    """
    from pyspark.sql.functions import udf

    read = _reader()
    return udf(lambda html: read(html, table_class), TABLE_TYPE, useArrow=False)


def table_reader(table_class: str = "common-table", at_once: int = 250):
    """The same as a pandas UDF, for pages that come in Arrow batches.

    The cells of a page take many times the memory of its text, so only the tables of ``at_once`` pages are
    held together, however many pages Spark hands over.
    """
    from collections.abc import Iterator

    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    read = _reader()

    @pandas_udf(TABLE_TYPE)
    def read_table(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for pages in batches:
            for first in range(0, len(pages), at_once):
                out = [read(h, table_class) for h in pages.iloc[first:first + at_once]]
                yield pd.DataFrame({"status": [s for s, _ in out], "rows": [r for _, r in out]})

    return read_table
