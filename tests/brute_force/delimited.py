import re


def split_records(
    text, delimiter=",", line_sep=None, header_rows=0, quote=None, trim=False
):
    """Parse delimited text one character at a time, skipping headers and empty records."""
    records, fields, field = [], [], ""
    was_quoted = in_quotes = False
    position = record_start = 0
    terminators = [line_sep] if line_sep else ["\r\n", "\n"]
    while position <= len(text):
        char = text[position : position + 1]
        terminator = next(
            (sep for sep in terminators if text.startswith(sep, position)), ""
        )
        if in_quotes and text.startswith(quote * 2, position):
            field, position = field + quote, position + 1
        elif char == quote and (in_quotes or not (field.strip(" ") if trim else field)):
            field = field if in_quotes else ""
            was_quoted, in_quotes = True, not in_quotes
        elif not in_quotes and (terminator or char in (delimiter, "")):
            fields.append(
                field if was_quoted else (field.strip(" ") if trim else field) or None
            )
            field, was_quoted = "", False
            if char != delimiter:
                records.append(fields if position > record_start else None)
                position += max(len(terminator) - 1, 0)
                fields, record_start = [], position + 1
        elif in_quotes or not was_quoted:
            field += char
        position += 1
    return [record for record in records[header_rows:] if record]


def convert_records(records, limits):
    """Convert records to typed tuples, or return an empty list if any record is invalid.

    Each limit is either a maximum string length or a range of allowed integers.
    """
    typed_rows = []
    for record in records:
        if len(record) != len(limits):
            return []
        row = []
        for field, limit in zip(record, limits):
            if field is not None and isinstance(limit, range):
                if not re.fullmatch("[+-]?[0-9]+", field) or int(field) not in limit:
                    return []
                field = int(field)
            elif field is not None and len(field) > limit:
                return []
            row.append(field)
        typed_rows.append(tuple(row))
    return typed_rows
