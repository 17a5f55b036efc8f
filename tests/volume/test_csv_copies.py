"""Tests that the raw and clean CSV tables are compressed unless consumers need plain text."""

import csv
import gzip
from pathlib import Path

from skyledger.cli import main
from skyledger.plans.clean import CleanReport, collect_and_clean
from skyledger.plans.collect import collect_responses
from skyledger.plans.layout import OutputLayout
from skyledger.plans.publish import published_dataset
from skyledger.plans.run import run_pipeline
from skyledger.schemas import (
    OBSERVATION_COLUMNS,
    PAYLOADS_SCHEMA,
    RESPONSES_SCHEMA,
    STATIONS_SCHEMA,
)
from skyledger.sources.csv_files import csv_table
from tests.support import (
    assert_rows_equal,
    daily,
    frame,
    observation,
    make_payload,
    response,
    station,
    write_tables,
)
from tests.volume.traffic import network, get_distinct_stations


def list_data_files(folder) -> list[Path]:
    return list(Path(folder).glob("[!_.]*"))


def get_file_suffixes(*folders) -> set[str]:
    return {file.suffix for folder in folders for file in list_data_files(folder)}


def assert_compact_csv(folder: str, row_count: int) -> None:
    files = list_data_files(folder)
    assert sum(file.stat().st_size for file in files) < 25 * row_count
    texts = [gzip.decompress(file.read_bytes()).decode("utf-8") for file in files]
    tables = [list(csv.reader(text.splitlines())) for text in texts]
    assert all(table[0] == list(OBSERVATION_COLUMNS) for table in tables)
    assert sum(len(table) - 1 for table in tables) == row_count


def test_pipeline_writes_all_rows_to_compressed_raw_and_clean_tables(spark, tmp_path):
    df = network(spark, cities=2, days=1000)
    layout = OutputLayout.under(str(tmp_path))
    assert (
        run_pipeline(
            get_distinct_stations(df), frame(spark, [], PAYLOADS_SCHEMA), layout, df
        ).warnings
        == []
    )
    assert_compact_csv(layout.raw, 2000)
    assert_compact_csv(layout.clean, 2000)
    assert_rows_equal(published_dataset(spark, layout.published).read(), df)


def test_append_preserves_compression_and_embedded_newlines(spark, tmp_path):
    # Synthetic city name containing quotes and a newline.
    existing_df, new_df = (
        frame(spark, [observation(city)]) for city in ("A", '甲,\n"乙"')
    )
    csv_table(spark, str(tmp_path), compress=True).append(existing_df)
    csv_table(spark, str(tmp_path)).append(new_df)
    assert get_file_suffixes(tmp_path) == {".gz"}
    assert_rows_equal(csv_table(spark, str(tmp_path)).read(), existing_df.union(new_df))


def test_large_compressed_partition_is_split_into_files_for_parallel_reads(
    spark, tmp_path
):
    df = spark.range(500_001).crossJoin(frame(spark, [observation()])).coalesce(1)
    table = csv_table(spark, str(tmp_path), compress=True)
    table.replace(df)
    assert len(list_data_files(tmp_path)) == 2
    assert table.read().count() == 500_001


def test_ingest_compresses_existing_and_collected_rows(spark, tmp_path):
    df = network(spark, cities=2, days=1000)
    layout = OutputLayout.under(str(tmp_path))
    arrays = daily("2024-01-01", "2024-01-02", relative_humidity_2m_mean=[50.0, None])
    payloads = frame(spark, [make_payload(1, "A", arrays)], PAYLOADS_SCHEMA)
    report = collect_and_clean(
        frame(spark, [station("A")], STATIONS_SCHEMA), payloads, layout, df
    )
    assert report.cleaned == CleanReport(2002, 1, 2001)
    assert_compact_csv(layout.raw, 2002)
    assert_compact_csv(layout.clean, 2001)


def test_collect_responses_compresses_raw_table(spark, tmp_path):
    df = network(spark, cities=2, days=1000)
    layout = OutputLayout.under(str(tmp_path))
    responses = frame(spark, [response(1, "A", daily("2024-01-01"))], RESPONSES_SCHEMA)
    collect_responses(
        frame(spark, [station("A")], STATIONS_SCHEMA), responses, layout, df
    )
    assert_compact_csv(layout.raw, 2001)


def test_uncompressed_table_stays_uncompressed(spark, tmp_path, tmp_path_factory):
    stations = [station("A"), station("B")]
    first_payload, second_payload = (
        make_payload(1, city, daily("2024-01-01")) for city in "AB"
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("inputs"), stations=stations, payloads=[first_payload]
    )
    assert (
        main(["collect", "--data", data_dir, "--root", str(tmp_path), "--plain-csv"])
        == 0
    )
    layout = OutputLayout.under(str(tmp_path))
    collect_and_clean(
        frame(spark, stations, STATIONS_SCHEMA),
        frame(spark, [second_payload], PAYLOADS_SCHEMA),
        layout,
    )
    assert get_file_suffixes(layout.raw, layout.clean) == {".csv"}
    assert_rows_equal(
        csv_table(spark, layout.clean).read().select("city"), [("A",), ("B",)]
    )
