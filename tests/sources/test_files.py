"""All file contents in this module, including the corrupt ones, are synthetic test data."""

import datetime
import io
import re
import zipfile

import pytest

from tabulark.plans import health, market, students, survey, wine
from tests.support import collect_rows, read_published_pandas, write_tables


@pytest.fixture
def load(spark, small_dir, tmp_path):
    """Run an ingestion job on the given uploads and return the loaded rows and rejected file IDs."""

    def run_job(job, folder, contents, columns):
        files = [
            {
                "file_id": file_id,
                "folder": folder,
                "file_name": "same name",
                "file_bytes": content,
            }
            for file_id, content in enumerate(contents, start=1)
        ]
        other_folder_file = {**files[0], "file_id": 99, "folder": "other"}
        data_dir = write_tables(
            tmp_path / "in", small_dir, landing_files=[*files, other_folder_file]
        )
        loaded_df = job(spark, data_dir, str(tmp_path / "out"))
        rows = collect_rows(
            loaded_df.select(*loaded_df.columns[:2], *columns),
            *loaded_df.columns[:2],
            columns[0],
        )
        return rows, sorted(
            read_published_pandas(tmp_path / "out", "rejected_files").file_id
        )

    return run_job


def make_workbook(rows_xml: str, shared: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet is stored as ``sheet2.xml``."""
    main_ns = 'xmlns="urn:main"'
    rels_ns = 'xmlns:r="urn:links"'
    parts = {
        "xl/workbook.xml": f'<workbook {main_ns} {rels_ns}><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": (
            '<Relationships><Relationship Id="a" Type="x/worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="b" Type="x/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            '<Relationship Id="c" Type="x/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet {main_ns}><row r="2"><c r="A2"><v>1</v></c></row></worksheet>',
        "xl/worksheets/sheet2.xml": f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_ns}>{shared}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def test_loads_valid_workbooks_and_rejects_corrupt_ones(load):
    workbook = make_workbook(
        '<row r="1"><c r="B1" t="s"><v>0</v></c><c r="AA1" t="inlineStr"><is><t>Data</t></is></c></row>'
        '<row r="2"><c r="B2"><v>1.5E-7</v></c><c r="AA2"><v>45810.9</v></c></row>'
        '<row r="3"><c r="B3"/><c r="C3" t="inlineStr"><is><t/></is></c></row>'
        '<row r="7"><c r="B7" t="s"><v>1</v></c><c r="AA7" t="str"><v>31/02/2024</v></c></row>'
        '<row><c><v>3</v></c><c t="e"><v>#N/A</v></c><c r="AA8" t="str"><v>01/02/2024</v></c></row>'
        '<row r="9"><c r="B9" t="b"><v>1</v></c><c r="AA9"><v>1E30</v></c></row>',
        shared="<si><r><t>Úl</t></r><r><t>timo</t></r></si><si><t> 12.5 </t></si>",
    )
    corrupt_files = [
        b"",
        workbook[:-40],
        make_workbook("<row>"),
        make_workbook('<row><c t="s"><v>5</v></c></row>'),
    ]
    assert load(
        market.workbook_load,
        "market",
        [workbook, *corrupt_files],
        ["trade_date", "last_price", "vol"],
    ) == (
        [
            (1, 2, datetime.date(2025, 6, 2), 1.5e-7, None),
            (1, 7, None, 12.5, None),
            (1, 8, datetime.date(2024, 2, 1), None, None),
            (1, 9, None, None, None),
        ],
        [2, 3, 4, 5],
    )


def test_health_exports_support_comma_and_semicolon_delimiters(load):
    comma_csv = b'\xef\xbb\xbfAGE,N_Age,Gender,Obesity\r\n"21,5","0,1",""" Male""",x\r\n\r\n"1.234,5",,,\r\n'
    semicolon_csv = b'Obesity;Age;gender\nx;21,5;""" Male"""\n;nan'
    invalid_files = [b"", b"Age\n3\n", b"Obesity,Age\n\xff,1\n"]
    rows, rejected_ids = load(
        health.export_load,
        "health",
        [comma_csv, semicolon_csv, *invalid_files],
        ["age", "gender", "obesity"],
    )
    assert rows == [
        (file_id, *row)
        for file_id in (1, 2)
        for row in [(1, 21.5, "Male", "x"), (2, None, None, None)]
    ]
    assert rejected_ids == [3, 4, 5]


def test_student_files_preserve_long_quoted_fields(load):
    long_text = ' Disse "não";\r\n\x85' + "é" * 200_000
    escaped_text = long_text.replace('"', '""')
    content = f'Destaque IEG;INDE 2022;N_Atingiu PV;Idade\n"{escaped_text}"; 7,5 ;1;9,5\n\n;8d;;-3\n'
    columns = ["destaque_ieg", "inde_2022", "atingiu_pv", "idade", "ra"]
    rows, rejected_ids = load(
        students.file_load,
        "students",
        [content.encode("latin-1"), b"RA;Fase\n"],
        columns,
    )
    assert rows == [
        (1, 1, long_text, 7.5, 1, None, None),
        (1, 2, None, None, None, -3, None),
    ]
    assert rejected_ids == []


def test_year_columns_are_inferred_per_file(load):
    files = [
        b"id;control;Produto;1970;1971\n1; vm_A ;  Tinto   seco ;5000000000;nd\n",
        b"ID;C;P;2020\n\n2;; \n",
    ]
    rows, _ = load(
        wine.product_files_load,
        "wine_products",
        files,
        ["year", "control_code", "product_name", "amount"],
    )
    assert rows == [
        (1, 1, 1970, " vm_A ", "Tinto seco", 5_000_000_000),
        (1, 1, 1971, " vm_A ", "Tinto seco", None),
        (2, 1, 2020, None, None, None),
    ]


def test_rejects_file_without_year_columns(load):
    assert load(
        wine.product_files_load, "wine_products", [b"just\nwords\n"], ["year"]
    ) == ([], [1])


def test_unpivots_paired_year_columns(load):
    content = (
        "Id\tPaís\t1970\t1970\t1971\t1971\r\n1\t Coreia,  Sul\t0\t7\t*\t9\r\n".encode()
    )
    rows, _ = load(
        wine.trade_files_load,
        "wine_trade",
        [content],
        ["year", "country", "quantity", "trade_value"],
    )
    assert rows == [
        (1, 1, 1970, "Coreia, Sul", 0, 7),
        (1, 1, 1971, "Coreia, Sul", None, 9),
    ]


def test_file_truncated_mid_character_keeps_complete_lines_and_is_reported(load):
    content = "Id\tPaís\t1970\t1970\n1\tPeru\t1\t2\n2\tJapã".encode()[:-1]
    assert load(wine.trade_files_load, "wine_trade", [content], ["country"]) == (
        [(1, 1, "Peru")],
        [1],
    )


def test_loads_directory_of_files_with_different_schemas(spark, tmp_path):
    (tmp_path / "a.csv").write_text("record_id,answer_1\n1,01\n")
    (tmp_path / "b.csv").write_text("answer_6,answer_1,record_id\n0.50,x,2\n")
    loaded_df = survey.file_load(spark, "unused", files_dir=str(tmp_path)).select(
        "record_id", "answer_1", "answer_6"
    )
    assert collect_rows(loaded_df, "record_id") == [(1, "1", None), (2, None, "0.5")]
