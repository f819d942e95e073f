"""Build Excel workbooks on the executors. Spark renders the cell XML; Python only zips it."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from stockplan.session import register_module_by_value

register_module_by_value(__name__)

# Well below Excel's limit of about one million rows per sheet, so files still open quickly.
ROWS_PER_WORKBOOK = 200_000

TEXT_CELL_TEMPLATE = '<c t="inlineStr"><is><t xml:space="preserve">%s</t></is></c>'

# Minimal set of OOXML package parts required for a single-sheet workbook.
OOXML_BASE_URI = "http://schemas.openxmlformats.org"
SPREADSHEET_NS = f"{OOXML_BASE_URI}/spreadsheetml/2006/main"
RELATIONSHIPS_NS = f"{OOXML_BASE_URI}/officeDocument/2006/relationships"
MEDIA_TYPE = "application/vnd.openxmlformats"
RELATIONSHIP_TEMPLATE = f"""<Relationships xmlns="{OOXML_BASE_URI}/package/2006/relationships">
    <Relationship Id="r1" Type="{RELATIONSHIPS_NS}/%s" Target="%s"/></Relationships>"""
STATIC_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{OOXML_BASE_URI}/package/2006/content-types">
        <Default Extension="rels" ContentType="{MEDIA_TYPE}-package.relationships+xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{MEDIA_TYPE}-officedocument.spreadsheetml.sheet.main+xml"/>
        <Override PartName="/xl/sheet.xml" ContentType="{MEDIA_TYPE}-officedocument.spreadsheetml.worksheet+xml"/>
        </Types>""",
    "_rels/.rels": RELATIONSHIP_TEMPLATE % ("officeDocument", "xl/workbook.xml"),
    "xl/_rels/workbook.xml.rels": RELATIONSHIP_TEMPLATE % ("worksheet", "sheet.xml"),
    "xl/workbook.xml": f"""<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">
        <sheets><sheet name="report" sheetId="1" r:id="r1"/></sheets></workbook>""",
}


def to_workbooks(
    df: DataFrame, rows_per_workbook: int = ROWS_PER_WORKBOOK
) -> DataFrame:
    """Convert ``df`` to workbooks with a header row, as ``path`` and ``content`` columns for ``write_files``.

    Finite numbers become numeric cells and other values become text, so nothing is interpreted as a formula.
    """
    header = "".join(TEXT_CELL_TEMPLATE % escape(name) for name in df.columns)
    cells_df = df.select(F.concat(*map(_build_cell_xml, df.schema)).alias("cells"))
    return cells_df.mapInArrow(
        partial(_batches_to_workbooks, header=header, limit=rows_per_workbook),
        "path string, content binary",
    )


def _build_cell_xml(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    text = F.regexp_replace(value.cast("string"), "_(?=x[0-9A-Fa-f]{4}_)", "_x005F_")
    for char in "&<>":
        text = F.replace(text, F.lit(char), F.lit(escape(char)))
    cell = F.when(value.isNull(), "<c/>")
    if isinstance(field.dataType, NumericType):
        cell = cell.when(
            ~F.isnan(value * 0), F.concat(F.lit("<c><v>"), value, F.lit("</v></c>"))
        )
    return cell.otherwise(F.format_string(TEXT_CELL_TEMPLATE, text))


def _batches_to_workbooks(
    batches: Iterator[pa.RecordBatch], header: str, limit: int
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch["cells"].to_pylist() for batch in batches)
    for file_index, first_row in enumerate(rows):
        path = f"part-{TaskContext.get().partitionId():05}-{file_index:03}.xlsx"
        content = _serialize_workbook(
            chain([header, first_row], islice(rows, limit - 1))
        )
        yield pa.RecordBatch.from_pylist([{"path": path, "content": content}])


def _serialize_workbook(rows: Iterable[str]) -> bytes:
    # XML cannot represent control characters, so use the OOXML _xHHHH_ escape sequence.
    escapes = {
        code: f"_x{code:04X}_" for code in (*range(9), *range(11, 32), 0xFFFE, 0xFFFF)
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as package:
        for name, xml in STATIC_PARTS.items():
            package.writestr(name, xml)
        with io.TextIOWrapper(
            package.open("xl/sheet.xml", "w"), "utf-8", newline=""
        ) as sheet:
            sheet.write(f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>')
            sheet.writelines(f"<row>{cells.translate(escapes)}</row>" for cells in rows)
            sheet.write("</sheetData></worksheet>")
    return buffer.getvalue()
