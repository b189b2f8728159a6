"""Extract text and tags from XML notes with Spark's built-in XML functions.

``xpath`` fails the job on a malformed document, so each one is first validated with a permissive ``from_xml``. That
parser stops at the end of the root element, so the content is wrapped in an outer element to validate trailing content
too. Neither function processes DTDs, so the few notes with DTD declarations are first expanded with expat.
"""

import io
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.arrays import let

_WRAPPER_TAG = "whole-content-of-the-file"

_DECLARATION = (
    r"""<\?xml\s+version\s*=\s*(?:"[\w.:-]*"|'[\w.:-]*')"""
    r"""(?:\s+encoding\s*=\s*(?:"[A-Za-z][\w.-]*"|'[A-Za-z][\w.-]*'))?"""
    r"""(?:\s+standalone\s*=\s*(?:"yes"|"no"|'yes'|'no'))?\s*\?>"""
)
_SIMPLE_DOCTYPE = r'<!DOCTYPE\s+[A-Za-z_][\w.-]*(?:\s+SYSTEM\s+"[^"]*")?\s*>'
# Markup that is only valid at the start of a file. Group 1 captures the comments in between.
_PROLOG = rf"(?s)\A\uFEFF?(?:{_DECLARATION})?((?>\s+|<!--.*?-->|<\?.*?\?>)*+)(?:{_SIMPLE_DOCTYPE})?"
# from_xml is more lenient than xpath about illegal characters, and about supplementary characters in names.
_NONCHARACTER = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
_SUPPLEMENTARY = r"[\x{10000}-\x{10FFFF}]"
_NON_ELEMENT_MARKUP = r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>"
_HAS_ONE_ROOT = "count(/*/*) = 1 and not(/*/text()[normalize-space()])"

# Entity expansion limit: a note may grow to _MAX_GROWTH times its length plus _MAX_EXTRA characters.
_MAX_GROWTH, _MAX_EXTRA = 10, 2**20


def has_dtd_declarations(content: Column) -> Column:
    """Check whether a note may have a DOCTYPE that declares more than its root element and an external DTD."""
    return content.contains("<!DOCTYPE") & content.rlike(
        f"(?!{_SIMPLE_DOCTYPE})<!DOCTYPE"
    )


def apply_dtd_declarations(content: Column) -> Column:
    """Expand a note's internal entities and fill in its default attributes.

    External resources are never read. A note that references an external entity, exceeds the expansion limit or is
    malformed becomes an empty string, which is also malformed XML. Only notes matching ``has_dtd_declarations`` are
    sent to Python workers.
    """

    @F.arrow_udf("string")
    def expand_dtds(notes: pa.Array) -> pa.Array:
        return pa.array(
            [note and _expand_internal_dtd(note) for note in notes.to_pylist()],
            pa.string(),
        )

    return F.coalesce(
        expand_dtds(
            F.when(has_dtd_declarations(content), F.try_validate_utf8(content))
        ),
        content,
    )


def try_wrap_xml(content: Column | str) -> Column:
    """Wrap the content in an outer element, returning null if the result is malformed. A simple DOCTYPE is ignored."""
    body = F.regexp_replace(F.try_validate_utf8(content), _PROLOG, "$1")

    def null_if_malformed(wrapped: Column) -> Column:
        schema = f"`{_WRAPPER_TAG}` string, `{_WRAPPER_TAG}-error` string"
        options = {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": f"{_WRAPPER_TAG}-error",
        }
        error = F.from_xml(
            F.regexp_replace(wrapped, _SUPPLEMENTARY, "*"), schema, options
        )[f"{_WRAPPER_TAG}-error"]
        return F.when(error.isNull() & ~wrapped.rlike(_NONCHARACTER), wrapped)

    return let(
        F.concat(F.lit(f"<{_WRAPPER_TAG}>"), body, F.lit(f"</{_WRAPPER_TAG}>")),
        null_if_malformed,
    )


def extract_note_text(document: Column | str) -> Column:
    """Extract the text of the root's first child from ``try_wrap_xml`` output, or null if there is no single root."""
    flagged_text = F.xpath_string(
        document, F.lit(f"concat(number({_HAS_ONE_ROOT}), /*/*/*[1])")
    )
    return let(
        flagged_text,
        lambda text: F.when(text.startswith("1"), F.substr(text, F.lit(2))),
    )


def extract_note_tags(document: Column | str) -> Column:
    """Extract the ``tag`` and ``time`` of each child of the root's second child from ``try_wrap_xml`` output.

    ``xpath`` returns values but not names, so each element's name is injected as its first attribute. The document's
    MD5 hash marks that attribute to distinguish it from the others, since a document cannot contain its own hash.
    """

    def extract_tags(marker: Column) -> Column:
        def parse_tags(values: Column) -> Column:
            def parse_tag(value: Column, i: Column) -> Column:
                next_value = F.get(values, i + 1)
                time = F.when(~next_value.startswith(marker), next_value)
                return F.when(
                    value.startswith(marker),
                    F.struct(F.substr(value, F.length(marker) + 1), time),
                )

            return F.array_compact(F.transform(values, parse_tag)).cast(
                "array<struct<tag: string, time: string>>"
            )

        template = F.replace(F.lit('<$1 _MARK="MARK$1"'), F.lit("MARK"), marker)
        marked = F.regexp_replace(
            F.regexp_replace(document, _NON_ELEMENT_MARKUP, " "),
            F.lit(r"<([^\s/>]+)"),
            template,
        )
        return let(
            F.xpath(
                marked, F.lit("/*/*/*[2]/*/@*[name() = 'time' or name() = name(/*/@*)]")
            ),
            parse_tags,
        )

    return let(F.md5(document), extract_tags)


def _expand_internal_dtd(note: str) -> str:
    output = io.StringIO(newline="")
    parser = expat.ParserCreate()

    def abort_parsing(*_) -> None:
        raise expat.ExpatError

    def write(markup: str) -> None:
        output.write(markup)
        if output.tell() > _MAX_GROWTH * len(note) + _MAX_EXTRA:
            abort_parsing()

    def write_start_tag(name: str, attributes: dict[str, str]) -> None:
        write(
            f"<{name}{''.join(f' {key}={quoteattr(value)}' for key, value in attributes.items())}>"
        )

    parser.StartElementHandler, parser.EndElementHandler = (
        write_start_tag,
        lambda name: write(f"</{name}>"),
    )
    parser.CharacterDataHandler = lambda text: write(escape(text, {"\r": "&#13;"}))
    parser.SkippedEntityHandler = parser.ExternalEntityRefHandler = abort_parsing
    try:
        parser.Parse(note, True)
    except expat.ExpatError:
        return ""
    return output.getvalue()
