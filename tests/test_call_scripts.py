"""Tests for importing SQL call scripts. All names, emails and errors are synthetic."""

import random
from collections import Counter
from datetime import date

import pytest

from tests.datasets import NOON
from tests.support import assert_matches_sql, read_records, collect_sorted_rows
from watchstats.jobs import loads, loads_sql, scripts
from watchstats.schema import FEEDS
from watchstats.sources.call_scripts import PROCEDURES, read_call_scripts
from watchstats.sources.statements import read_statements

SPECIAL_CHARS_TEXT = "D'Or; -- no comment\r\nCALL add_producer('x', NULL);\n/* $$ \\' ::int TO_DATE('', '') 🎬]"

# Statements that cannot be parsed as valid calls, mapped to their quarantine reason.
MALFORMED_SCRIPTS = {
    "CREATE PROCEDURE p() AS $$\nBEGIN\nCALL add_producer('inner', NULL);\nEND $$;": "syntax",
    "CALL add_producer('a' 'b');": "syntax",
    "CALL add_producer(upper('a'), NULL);": "syntax",
    "CALL user_seen_movies(1, ARRAY[1], ARRAY[1], ARRAY[TO_DATE('1/2/24', 'DD/MM/YY')]);": "syntax",
    "CALL add_producer('cut off',": "syntax",
    "CALL drop_everything();": "procedure",
    "CALL add_producer('one');": "arguments",
    "CALL add_producer(7, NULL);": "arguments",
    "CALL add_user('a', 'b', 3000000000, 'c', true);": "arguments",
    "CALL add_user('a', 'b', 3, 'c', 1);": "arguments",
    "CALL add_actors_to_movie(1, 2);": "arguments",
    "CALL add_actors_to_movie(1, ARRAY[2, 'x']);": "arguments",
    ".\n.": "syntax",
}


def literal(value, dates=False):
    if isinstance(value, list):
        return f"ARRAY[{', '.join(literal(item, dates=True) for item in value)}]"
    if isinstance(value, str):
        quoted = "'" + value.replace("'", "''") + "'"
        return f"TO_DATE({quoted}, 'YYY-MM-DD')" if dates else quoted
    return "NULL" if value is None else str(value).lower()


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("chunk_lines", "split_bytes"), [(1, 10**6), (3, 700), (1024, 10**6)]
)
def test_statement_parsing_is_independent_of_file_splits(
    spark, tmp_path, chunk_lines, split_bytes
):
    rng = random.Random(1)
    parts = [
        literal(SPECIAL_CHARS_TEXT),
        "''",
        "-- it's; /*\n",
        "/* ';\n\nCALL */",
        "$$';\n--$$",
        "\n- x/ $ ",
    ]
    statements = [
        "".join([*rng.choices(parts, k=rng.randint(0, 6)), " ;"]) for _ in range(120)
    ]
    files = {"a b.sql": statements[:80], "a!.sql": statements[80:]}
    for name, texts in files.items():
        (tmp_path / name).write_bytes("".join(texts).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    actual = [
        text
        for _, text in collect_sorted_rows(
            read_statements(spark, str(tmp_path), chunk_lines)
        )
    ]
    assert actual == [text for texts in files.values() for text in [*texts, "\n"]]


def test_preserves_values_and_quarantines_malformed_statements(spark, tmp_path):
    valid_lines = [
        f"call ADD_PRODUCER ( {literal(SPECIAL_CHARS_TEXT)}, /* why; */ '' ) ; -- it's the first",
        "/* CALL add_producer('not this', NULL);\n*/;\n",
        "CALL add_producer('NULL', null);CALL add_actors_to_movie(-9007199254740993, NULL);",
        "CALL user_seen_movies(\n  NULL,\n  ARRAY[1, NULL], -- two\n  ARRAY[]::INT[],",
        "  ARRAY[TO_DATE('2024-02-30', 'YYY-MM-DD'), NULL, 'it''s, ]']);",
    ]
    (tmp_path / "1.sql").write_bytes(
        "\r\n".join([*MALFORMED_SCRIPTS, *valid_lines, "-- the end"]).encode()
    )
    feeds, quarantine_df = read_call_scripts(spark, str(tmp_path), NOON, chunk_lines=2)
    assert collect_sorted_rows(quarantine_df, "text", "reason") == sorted(
        MALFORMED_SCRIPTS.items()
    )
    assert collect_sorted_rows(
        feeds["catalog_calls"], "seq", "kind", "name", "country", "movie_id"
    ) == [
        (1, "add_producer", SPECIAL_CHARS_TEXT, "", None),
        (2, "add_producer", "NULL", None, None),
        (3, "add_cast", None, None, -9007199254740993),
    ]
    watches_df = feeds["watch_calls"].drop("called_at")
    assert collect_sorted_rows(watches_df) == [
        (4, None, [1, None], [], ["2024-02-30", None, "it's, ]"])
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize("dataset", ["small", "odd", "empty"])
def test_calls_round_trip_through_scripts_and_load_identically(
    spark, datasets, tmp_path, dataset
):
    source_dir = datasets[dataset]
    output_dir = str(tmp_path / "calls")
    expected = {}
    call_counts = Counter()
    procedure_names = {
        (procedure.feed, procedure.kind): name for name, procedure in PROCEDURES.items()
    }
    (tmp_path / "scripts").mkdir()
    for feed in FEEDS:
        lines = []
        for call in sorted(
            read_records(source_dir, feed), key=lambda call: call["seq"]
        ):
            if name := procedure_names.get((feed, call.get("kind"))):
                arguments = {
                    argument: call[argument] for argument in PROCEDURES[name].arguments
                }
                lines.append(
                    f"CALL {name}({',\n  '.join(map(literal, arguments.values()))});"
                )
                call_counts[name] += 1
                expected[name, call_counts[name]] = arguments
        (tmp_path / "scripts" / f"{feed}.sql").write_bytes(
            "\n".join([*lines, "."]).encode()
        )

    imported_df = scripts.import_call_scripts(
        spark, f"{tmp_path}/scripts", output_dir, date(2024, 2, 1)
    )
    for row in imported_df.collect():
        arguments = expected.pop(row[:2])
        assert row[2:] == tuple(map(arguments.get, imported_df.columns[2:]))
    assert not expected
    assert (
        collect_sorted_rows(spark.read.parquet(f"{output_dir}/quarantine"), "text")
        == [(".",)] * 4
    )
    movies_df = loads.load_dataset(spark, source_dir, calls=output_dir)
    assert_matches_sql(movies_df, source_dir, loads_sql.LOADED_MOVIES)
    with pytest.raises(FileExistsError):
        scripts.import_call_scripts(spark, f"{tmp_path}/scripts", output_dir)
