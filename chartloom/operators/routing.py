"""Route the sections of a document to the admission side or the discharge side.

Every source is first normalised to one schema: a row per document with ``sections``, an array of (heading, body)
structs. Both sides are then built within the row, without a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.arrays import constant, let
from chartloom.functions.text import contains_any
from chartloom.operators.relational import literal_table

ADMISSION, DISCHARGE = SIDES = ("admission", "discharge")

# A case report section is routed to the discharge side if its heading contains any of these keywords.
DISCHARGE_KEYWORDS = (
    "treatment",
    "findings",
    "complications",
    "procedure",
    "management",
    "followup",
    "therapy",
    "differential",
)


@dataclass(frozen=True)
class HeadingRouting:
    """Routes sections by exact match against each side's list of headings."""

    admission: Sequence[str]
    discharge: Sequence[str]

    def to_admission(self, heading: Column) -> Column:
        """Return whether the heading belongs to the admission side."""
        return heading.isin(*self.admission)

    def to_discharge(self, heading: Column) -> Column:
        """Return whether the heading belongs to the discharge side."""
        return heading.isin(*self.discharge)

    def side(self, heading: Column) -> Column:
        """Return the heading's side, or null if neither matches. Admission takes precedence if both match."""
        return F.when(self.to_admission(heading), ADMISSION).when(
            self.to_discharge(heading), DISCHARGE
        )

    def require_disjoint(self) -> None:
        """Raise ``ValueError`` if a heading is in both lists, since shared text would leak which sides match."""
        conflicts = sorted(set(self.admission) & set(self.discharge))
        if conflicts:
            raise ValueError(
                f"Listed for both the admission and the discharge side: {', '.join(conflicts)}"
            )


class KeywordRouting(HeadingRouting):
    """Extends list-based routing with keyword matching for the free-text headings of case reports."""

    def to_admission(self, heading: Column) -> Column:
        is_working_diagnosis = heading.contains("diagnosis") & ~heading.contains(
            "differential"
        )
        return (
            super().to_admission(heading)
            | heading.contains("features")
            | is_working_diagnosis
        )

    def to_discharge(self, heading: Column) -> Column:
        return super().to_discharge(heading) | contains_any(heading, DISCHARGE_KEYWORDS)


def section(heading: Column, body: Column) -> Column:
    """Build one struct of the ``sections`` array."""
    return F.struct(heading.alias("heading"), body.alias("body"))


def sections_in_document_order(predicate: Callable[[Column], Column]) -> Column:
    """Return the sections whose heading satisfies ``predicate``, in document order."""
    return F.filter("sections", lambda s: predicate(s.heading))


def sections_in_list_order(headings: Sequence[str]) -> Column:
    """Return the sections whose heading is in ``headings``, ordered by its first position in that list."""
    unique_headings = constant(list(dict.fromkeys(headings)), "array<string>")
    return F.flatten(
        F.transform(
            unique_headings,
            lambda target: sections_in_document_order(lambda h: h == target),
        )
    )


def heading_counts(documents: DataFrame) -> DataFrame:
    """Count sections and documents per ``source`` and heading in ``headings``.

    A heading's first occurrence in a document is flagged within the row, so only partial counts are shuffled.
    """

    def flag_first_occurrences(headings: Column) -> Column:
        def flag_heading(heading: Column, i: Column) -> Column:
            return F.struct(
                heading.alias("heading"),
                (~heading.eqNullSafe(F.get(headings, i - 1))).alias("is_first"),
            )

        return F.transform(headings, flag_heading)

    occurrences = documents.select(
        "source",
        F.inline(
            let(F.sort_array(F.array_compact("headings")), flag_first_occurrences)
        ),
    )
    return occurrences.groupBy("source", "heading").agg(
        F.count("*").alias("n_sections"), F.count_if("is_first").alias("n_documents")
    )


def compare_with_lists(
    counts: DataFrame, routings: dict[str, HeadingRouting]
) -> DataFrame:
    """Add routing list membership flags to ``heading_counts``, plus a zero-count row for each unused list entry."""
    entries = [
        (source, heading, heading in routing.admission, heading in routing.discharge)
        for source, routing in routings.items()
        for heading in sorted({*routing.admission, *routing.discharge})
    ]
    schema = "source string, heading string, on_admission_list boolean, on_discharge_list boolean"
    entries_df = literal_table(counts.sparkSession, entries, schema)
    return (
        counts.join(entries_df, ["source", "heading"], "full").fillna(0).fillna(False)
    )
