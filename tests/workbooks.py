"""Helpers that build minimal XLSX workbooks from raw XML for tests."""

import io
import zipfile

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Indices of the cell styles defined by ``workbook``.
PLAIN, BUILT_IN_DATE, CUSTOM_TIME, MONEY = range(4)


def text_cell(address: str, text: str) -> str:
    return f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>'


def shared_cell(address: str, index: int) -> str:
    return f'<c r="{address}" t="s"><v>{index}</v></c>'


def number_cell(address: str, number: float, style: int = PLAIN) -> str:
    return f'<c r="{address}" s="{style}"><v>{number}</v></c>'


def workbook(rows: list[list[str]], shared: tuple[str, ...] = ()) -> bytes:
    """Build a two-sheet XLSX workbook. The first sheet contains ``rows`` but is stored as ``sheet2.xml``."""

    def build_sheet_xml(sheet_rows: list[list[str]]) -> str:
        body = "".join(f"<row>{''.join(row)}</row>" for row in sheet_rows)
        return f"<worksheet {_MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>"

    relationships = {
        "notes": ("worksheet", "worksheets/sheet1.xml"),
        "data": ("worksheet", "/xl/worksheets/sheet2.xml"),
        "texts": ("sharedStrings", "sharedStrings.xml"),
        "styles": ("styles", "styles.xml"),
    }
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    parts = {
        "workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>
            <sheet name="Data" r:id="data"/><sheet name="Notes" r:id="notes"/></sheets></workbook>""",
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "styles.xml": f"""<styleSheet {_MAIN_XMLNS}><numFmts>
            <numFmt numFmtId="164" formatCode="dd.mm.yyyy hh:mm"/>
            <numFmt numFmtId="165" formatCode='[Red]0.00 "dollars"'/></numFmts><cellXfs>
            <xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>
            </cellXfs></styleSheet>""",
        "sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared)}</sst>",
        "worksheets/sheet1.xml": build_sheet_xml(
            [[text_cell("A1", "Notes")], [text_cell("A2", "skip me")]]
        ),
        "worksheets/sheet2.xml": build_sheet_xml(rows),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part_name, xml in parts.items():
            archive.writestr(f"xl/{part_name}", xml)
    return buffer.getvalue()
