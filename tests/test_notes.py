"""Tests for note consolidation, note profiling and admission labels."""

from collections import defaultdict
from datetime import date, timedelta

from chartloom.plans import datasets, labels, notes
from tests.odd_rows import admission, note
from tests.support import collect_dicts, spark_settings, read_table_rows, write_tables


def test_consolidation_merges_addenda_and_keeps_latest_duplicate(spark, tmp_path):
    def make_date(day: int) -> date:
        return date(2100, 1, day)

    input_dir = write_tables(
        tmp_path,
        note_events=[
            note(1, 10, "a", chartdate=make_date(1)),
            note(2, 10, "b\n", chartdate=make_date(3), description="Addendum"),
            note(3, 20, "a", chartdate=make_date(9)),
            note(4, 30, "c", chartdate=make_date(1), description="Addendum"),
            note(5, 40, "d", chartdate=make_date(1)),
            note(6, 50, "d", chartdate=make_date(2)),
            note(7, 10, "e", chartdate=make_date(2), category="Nursing"),
            note(8, None, "f", chartdate=make_date(2)),
        ],
        admissions=[
            *map(admission, (10, 30, 40)),
            admission(20, admission_type="NEWBORN"),
            admission(50, admission_type=None),
        ],
    )
    summaries = (
        notes.consolidate_notes(spark, input_dir)
        .select("hadm_id", "row_id", "text")
        .collect()
    )
    assert sorted(map(tuple, summaries)) == [(10, 1, "a\n\nb"), (50, 6, "d")]


def test_length_of_stay_rounds_half_to_even_and_ignores_session_time_zone(
    spark, tmp_path
):
    class_by_hours = {
        -1: 0,
        73.2: 0,
        73.21: 1,
        168: 1,
        169.2: 1,
        169.21: 2,
        337.2: 2,
        339: 3,
    }
    input_dir = write_tables(
        tmp_path,
        admissions=[
            admission(i, timedelta(hours=hours))
            for i, hours in enumerate(class_by_hours)
        ],
    )
    # These stays span the start of daylight saving time in New York.
    with spark_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        classes = [
            row.los_label
            for row in labels.stay_classes(spark, input_dir)
            .orderBy("hadm_id")
            .collect()
        ]
    assert classes == list(class_by_hours.values())


def test_short_codes_preserve_file_order_letters_and_leading_zeros(spark, odd_tables):
    rows = labels.short_code_labels(spark, odd_tables).collect()
    short_codes = {(row.code_system, row.hadm_id): row.short_codes for row in rows}
    assert short_codes["diagnosis", 1] == "428,250"
    assert short_codes["diagnosis", 2] == "V458,e87, 42"
    assert short_codes["procedure", 1] == "033,V45"


def test_leading_zeros_can_be_stripped_from_procedure_codes(spark, odd_tables):
    dataset_df = datasets.procedure_dataset(spark, odd_tables, strip_leading_zeros=True)
    assert dataset_df.filter("id = 1").first().short_codes == "331,V45"


def test_hierarchy_labels_include_words_from_all_code_titles(spark, odd_tables):
    row = (
        labels.hierarchy_labels(spark, odd_tables)
        .filter("code_system = 'diagnosis' AND hadm_id = 11")
        .first()
    )
    assert row.labels == ["428", "4280", "a\\b", "leg", "nonhealing", "wound", "étude"]


def test_label_file_is_single_line_in_vocabulary_order(spark, odd_tables, tmp_path):
    labels.short_code_vocab(spark, odd_tables, str(tmp_path))
    assert (
        tmp_path / "short_code_vocab" / "procedure.txt"
    ).read_text() == "033 V45 428"


def test_approx_note_profile_is_within_error_bounds(spark, any_tables):
    notes_by_category = defaultdict(list)
    for row in read_table_rows(any_tables, "note_events"):
        if row["text"] is not None:
            notes_by_category[
                "(none)" if row["category"] is None else row["category"]
            ].append(row)

    profiles = collect_dicts(notes.approx_note_profile(spark, any_tables))
    assert sorted(profile["category"] for profile in profiles) == sorted(
        notes_by_category
    )
    for profile in profiles:
        rows = notes_by_category[profile["category"]]
        word_counts = [len(row["text"].split()) for row in rows]
        assert (profile["n_notes"], profile["max_words"]) == (
            len(rows),
            max(word_counts),
        )
        for approx_col, source_col in (
            ("approx_patients", "subject_id"),
            ("approx_texts", "text"),
        ):
            exact_count = len({row[source_col] for row in rows} - {None})
            assert abs(profile[approx_col] - exact_count) <= max(2, 0.05 * exact_count)
        for percentile in (50, 90, 99):
            estimate = profile[f"words_p{percentile}"]
            assert estimate in word_counts
            assert sum(count <= estimate for count in word_counts) >= (
                percentile / 100 - 0.005
            ) * len(rows)
            assert sum(count < estimate for count in word_counts) <= (
                percentile / 100 + 0.005
            ) * len(rows)
