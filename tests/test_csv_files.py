"""Test that CSV files are split across tasks when the result matches a whole-file read."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phreatic.operators.relational import union_all
from phreatic.schemas.sheets import WORKLIST_SHEETS
from phreatic.sources.csv_files import read_csv, find_unsplittable_files
from phreatic.sources.files import create_reader
from phreatic.sources.sheets import read_sheet
from tests.support import index_by_key, override_conf

SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "16k"}

# Synthetic files, several of them deliberately malformed.
SPLITTABLE_FILES = {
    "plain": "a,b\n1,2\n\n3,\n,4",
    "windows": 'a,b\r\n1,"2"\r\n\r\n3,4\r\n',
    "quoted": 'a,b\n"x, ""y""",""\n" ",back\\\n',
    "ragged": "a,b\n1\n1,2,3\n#,\n",
    "marked één": "\ufeffa,b\né,😀\na,b\n",
}
UNSPLITTABLE_FILES = {
    "break": 'a,b\n1,"two\nlines"\n3,4\n',
    "return één": 'a,b\n1,"lone\rreturn"\n',
    "old mac": "a,b\r1,2\r",
    "stray quotes": 'a,b\n5" pipe,"opens\nand closes",6"\n',
    "blanks": "a,b\n  \n1,2\n",
    "cut off": 'a,b\n1,"never closed\n3,4\n',
}


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("a string, b string")


def collect_rows_by_file(*dfs) -> list[tuple]:
    combined_df = union_all(df.select("_metadata.file_name", "*") for df in dfs)
    return sorted(map(tuple, combined_df.collect()), key=lambda row: row[0])


def test_reader_is_selected_by_file_splittability(spark, schema, tmp_path):
    for name, text in (SPLITTABLE_FILES | UNSPLITTABLE_FILES).items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    unsplittable_names = {
        path.rpartition("/")[2].replace("%20", " ")
        for path in find_unsplittable_files(spark, str(tmp_path))
    }

    assert unsplittable_names == {f"{name}.csv" for name in UNSPLITTABLE_FILES}
    whole_file_df = create_reader(spark, schema, "csv").load(str(tmp_path))
    assert collect_rows_by_file(
        *read_csv(spark, str(tmp_path), schema)
    ) == collect_rows_by_file(whole_file_df)


def test_read_csv_matches_whole_file_reader_on_random_files(spark, schema, tmp_path):
    rng = Random(1)
    cells = [
        "",
        "x",
        " y ",
        '""',
        '"a,b"',
        '"say ""hi"""',
        '""""',
        "\\",
        '"\\"',
        '"two\nlines"',
        '5"',
        "\t",
        "#",
    ]
    for file_index in range(150):
        lines = [
            ",".join(rng.choices(cells, k=rng.choice([1, 2, 2, 3]))) for _ in range(3)
        ]
        (tmp_path / f"{file_index}.csv").write_bytes(
            rng.choice(["\n", "\r\n"]).join(["a,b", *lines]).encode()
        )
    splittable_df, unsplittable_df = read_csv(spark, str(tmp_path), schema)

    assert min(splittable_df.count(), unsplittable_df.count()) > 100
    assert collect_rows_by_file(splittable_df, unsplittable_df) == collect_rows_by_file(
        create_reader(spark, schema, "csv").load(str(tmp_path))
    )


def test_large_file_is_split_across_partitions_and_preserves_row_order(spark, tmp_path):
    ids = [f"['GLD{n}', 'GLD0']" for n in range(5000)]
    (tmp_path / "0.csv").write_text('broId\n"two\nlines"\n')
    (tmp_path / "1.csv").write_text(
        "\n".join(["broId", *(f'"{cell}"' for cell in ids)])
    )
    with override_conf(spark, SMALL_SPLIT_CONF):
        splittable_df, _ = read_csv(
            spark, str(tmp_path), StructType.fromDDL("broId string")
        )
        assert splittable_df.select(F.spark_partition_id()).distinct().count() > 4
        sheet_df, _ = read_sheet(spark, str(tmp_path), WORKLIST_SHEETS["duplicates"])

    assert index_by_key(sheet_df, "row_no", "bro_ids") == dict(
        enumerate(["two\nlines", *ids])
    )
