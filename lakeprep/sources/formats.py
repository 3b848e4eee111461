"""Reusable file format definitions that control how Spark parses file text into records.

Formats are implemented as column expressions because Spark's CSV and JSON readers are too
permissive for validation: they replace invalid bytes, drop blank lines, skip at most one header
row, and accept duplicate keys and trailing text.
"""

from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    char_length,
    concat,
    json_array_length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from lakeprep.functions.documents import (
    extract_array,
    extract_object,
    parse_json_strict,
)
from lakeprep.functions.expressions import let
from lakeprep.sources import transfer


@dataclass(frozen=True)
class FileFormat(ABC):
    """Base file format. Large files are split into record-aligned blocks; small ones are not.

    If ``gzip`` is set, ``.gz`` files are decompressed. File names do not otherwise affect parsing.
    """

    _: KW_ONLY
    gzip: bool = False

    #: Rejection reason reported when ``records`` returns null for a block.
    expectation = "malformed content"

    @property
    def slicer(self) -> transfer.RangeReader | None:
        """Reader for a block at a byte range. It may guess boundaries; ``count`` validates them."""
        return None

    @property
    def cutter(self) -> transfer.BlockSplitter | None:
        """Block splitter for files that must be read sequentially."""
        return None

    @abstractmethod
    def records(self, text: Column, is_first_block: Column) -> Column:
        """Split a block into an array of records."""

    def count(self, text: Column, is_first_block: Column) -> Column:
        """Count the records in a block, or return null if the block ends mid-record."""
        return array_size(self.records(text, is_first_block))

    def value(self, record: Column) -> Column:
        """Parse a single record, returning null if it is malformed."""
        return record


def _escape_delimiter(character: str) -> str:
    """Escape a character as a pattern that qualifies for the JVM's non-regex split fast path."""
    return character if character.isalnum() else f"\\{character}"


@dataclass(frozen=True)
class Delimited(FileFormat):
    """Delimited text. Each record is parsed into an array of fields, with empty fields as null.

    Attributes:
        field_delimiter: The character that separates fields.
        record_delimiter: The character that terminates each record. Defaults to LF or CRLF.
        header_records: The number of records to skip at the start of every file.
        quote: Optional quote character. Quoted fields may contain either delimiter, a doubled
            quote is a literal quote, and a quoted empty field is an empty string rather than null.
        trim_spaces: Whether to trim leading and trailing spaces from each field.

    Empty records are skipped.
    """

    field_delimiter: str = ","
    record_delimiter: str | None = None
    header_records: int = 0
    quote: str | None = None
    trim_spaces: bool = False

    def __post_init__(self):
        chars = [
            self.field_delimiter,
            self.record_delimiter or "\n",
            *filter(None, [self.quote]),
        ]
        if len(set(chars)) < len(chars) or not all(
            len(c) == 1 and c.isascii() for c in chars
        ):
            raise ValueError(
                "delimiters and the quote must be different, single ASCII characters"
            )

    @property
    def slicer(self) -> transfer.RangeReader:
        return partial(transfer.slice_text, self._record_end.encode())

    @property
    def cutter(self) -> transfer.BlockSplitter:
        pattern = (
            f"(?:{self._closed_record}{self._record_end})*+" if self.quote else None
        )
        return partial(
            transfer.cut_after_match, (pattern or f".*{self._record_end}").encode()
        )

    def count(self, text: Column, is_first_block: Column) -> Column:
        count = super().count(text, is_first_block)
        if not self.quote:
            return count
        pattern = self._closed_record
        return when(
            text.rlike(rf"\A(?:{pattern}{self._record_end})*+{pattern}\z"), count
        )

    def records(self, text: Column, is_first_block: Column) -> Column:
        if self.quote:
            pattern = self._record(f"(?:{self._enclosed})?+{self._plain}")
            records = regexp_extract_all(
                text, lit(rf"({pattern})(?:{self._record_end}|\z)"), 1
            )
        elif self.record_delimiter:
            records = split(text, _escape_delimiter(self.record_delimiter))
        else:
            records = split(replace(text, lit("\r\n"), lit("\n")), "\n")
        start_index = when(is_first_block, self.header_records + 1).otherwise(1)
        return array_remove(F.slice(records, start_index, transfer.MAX_BLOCK_BYTES), "")

    def value(self, record: Column) -> Column:
        delimiter = _escape_delimiter(self.field_delimiter)

        def maybe_trim(field: Column) -> Column:
            return trim(field) if self.trim_spaces else field

        def normalize(field: Column) -> Column:
            return when(maybe_trim(field) != "", maybe_trim(field))

        unquoted_fields = transform(split(record, delimiter), normalize)
        if not self.quote:
            return unquoted_fields

        def unquote(field: Column) -> Column:
            inner = substr(
                maybe_trim(field), lit(2), char_length(maybe_trim(field)) - 2
            )
            text = replace(inner, lit(self.quote * 2), lit(self.quote))
            return when(maybe_trim(field).startswith(self.quote), text).otherwise(
                normalize(field)
            )

        pattern = f"({self._enclosed}{self._padding}|(?!{self._opening})[^{delimiter}]*+){delimiter}"
        terminated = concat(record, lit(self.field_delimiter))
        quoted_fields = transform(
            regexp_extract_all(terminated, lit(pattern), 1), unquote
        )
        return when(~record.contains(self.quote), unquoted_fields).when(
            terminated.rlike(rf"\A(?:{pattern})*+\z"), quoted_fields
        )

    @property
    def _record_end(self) -> str:
        return (
            _escape_delimiter(self.record_delimiter)
            if self.record_delimiter
            else r"\r?\n"
        )

    @property
    def _padding(self) -> str:
        return " *+" if self.trim_spaces else ""

    @property
    def _opening(self) -> str:
        return f"{self._padding}{_escape_delimiter(self.quote)}"

    @property
    def _enclosed(self) -> str:
        quote = _escape_delimiter(self.quote)
        return f"{self._padding}(?:{quote}[^{quote}]*+{quote})++"

    @property
    def _plain(self) -> str:
        delimiter = _escape_delimiter(self.field_delimiter)
        if self.record_delimiter:
            return f"[^{delimiter}{self._record_end}]*+"
        return rf"(?:[^{delimiter}\r\n]++|\r(?!\n))*+"

    @property
    def _closed_record(self) -> str:
        """Regex for a record with no unclosed quote that could consume subsequent text."""
        field_start = (
            f"{self._enclosed}(?!{_escape_delimiter(self.quote)})|(?!{self._opening})"
        )
        return self._record(f"(?:{field_start}){self._plain}")

    def _record(self, field: str) -> str:
        """Build a record regex from a field regex, with a fast path for records without quotes."""
        terminators = self._record_end if self.record_delimiter else r"\r\n"
        unquoted = (
            f"[^{_escape_delimiter(self.quote)}{terminators}]*+(?={self._record_end})"
        )
        return f"(?:{unquoted}|{field}(?:{_escape_delimiter(self.field_delimiter)}{field})*+)"


@dataclass(frozen=True)
class JsonArray(FileFormat):
    """A file is one strict JSON array, and each element, even a null, is a VARIANT record."""

    expectation = "not exactly one strict JSON array"

    @property
    def slicer(self) -> transfer.RangeReader:
        return transfer.slice_json_array

    @property
    def cutter(self) -> transfer.BlockSplitter:
        return partial(transfer.cut_json_array, None)

    def records(self, text: Column, is_first_block: Column) -> Column:
        return extract_array(parse_json_strict(text))

    def count(self, text: Column, is_first_block: Column) -> Column:
        return json_array_length(text)


@dataclass(frozen=True)
class JsonObject(FileFormat):
    """One strict JSON object per file, such as a GeoJSON collection, read as one VARIANT record.

    ``long_member`` names an array that may exceed the VARIANT size limit. Large files then yield
    several records, each the object with a chunk of that array. The last record has all members.
    """

    long_member: str | None = None

    expectation = "not exactly one strict JSON object"

    @property
    def cutter(self) -> transfer.BlockSplitter | None:
        key = self.long_member
        return partial(transfer.cut_json_array, key.encode()) if key else None

    def records(self, text: Column, is_first_block: Column) -> Column:
        return let(
            parse_json_strict(text),
            lambda document: when(
                extract_object(document).isNotNull(), array(document)
            ),
        )


@dataclass(frozen=True)
class JsonLines(FileFormat):
    """One strict JSON value per non-blank line, each read as a VARIANT record."""

    @property
    def slicer(self) -> transfer.RangeReader:
        return partial(transfer.slice_text, b"\n")

    @property
    def cutter(self) -> transfer.BlockSplitter:
        return partial(transfer.cut_after_match, rb".*\n")

    def records(self, text: Column, is_first_block: Column) -> Column:
        return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def value(self, record: Column) -> Column:
        return parse_json_strict(record)
