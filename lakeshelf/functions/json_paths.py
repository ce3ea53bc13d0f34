"""JSON text columns: key-path extraction and sample-typed parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete_json(text: Column) -> Column:
    """Whether text is exactly one JSON value, with nothing before or after it.

    Spark's parser stops after the first value, so the text is read as the
    first of two array elements: anything left over breaks the array.  The second
    element is a hash of the text, which the text itself cannot hold.
    """
    mark = F.xxhash64(text).cast("string")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", strict)
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == mark), F.lit(False))


def complete_json(text) -> Column:
    """Text that is exactly one JSON value; NULL for any other."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(is_complete_json(col), col)


def json_field(text, *keys: str) -> Column:
    """The value at a key path of JSON text, e.g. ``json_field("profile", "address", "country")``.

    Keys match case-sensitively.  A string value comes back as its unescaped
    text; a missing key, a JSON null, a NULL input or text that is not valid
    JSON gives NULL.
    """
    return F.get_json_object(complete_json(text), "$." + ".".join(keys))


def parse_json_text(text, sample: str) -> Column:
    """Parse JSON text into the struct type inferred from ``sample``.

    Field order is alphabetical, as schema inference gives it.  Text that is
    not valid JSON gives a struct of NULLs; NULL text gives NULL.
    """
    col = F.col(text) if isinstance(text, str) else text
    readable = F.when(col.isNull() | is_complete_json(col), col).otherwise("{}")
    return F.from_json(readable, F.schema_of_json(F.lit(sample)))


def json_members(text) -> Column:
    """The top-level members of a JSON object as an array of ``(field, value)`` structs, in the order of the text.

    A string value comes as its unescaped text, any other as it is written but
    without white space between tokens, and a JSON null as NULL.  Of a repeated
    key only the last member counts.

    Spark's parser writes numbers and escapes anew, so it gets them inside
    strings: control characters, which JSON text cannot hold as such, mark the end
    of each string, the start of each number, both ends of each escape and an escaped backslash.
    """
    col = F.col(text) if isinstance(text, str) else text
    escapes = F.replace(F.regexp_replace(col, r'\\(?:"|(.))', "\x02$1\x03"), F.lit("\\"), F.lit("\x04"))
    strings = F.regexp_replace(escapes, r'"([^"]*)"|(-?[0-9][-+.0-9eE]*)', '"$1\x01$2"')
    plain = F.map_entries(F.from_json(col, "map<string,string>"))
    marked = F.map_values(F.from_json(strings, "map<string,string>", {"allowUnquotedControlChars": "true"}))

    def as_written(value: Column) -> Column:
        value = F.regexp_replace(value, r'"\\u0001([^"]+)"', "$1")
        for mark, original in ((r"\u0001", ""), (r"\u0002\u0003", r'\"'), (r"\u0002", "\\"), (r"\u0004", "\\"), (r"\u0003", "")):
            value = F.replace(value, F.lit(mark), F.lit(original))
        return value

    def member(entry: Column, value: Column) -> Column:
        shown = (F.when(value.endswith("\x01"), entry["value"]).when(value.startswith("\x01"), F.substr(value, F.lit(2)))
                 .otherwise(as_written(value)))
        return F.struct(entry["key"].alias("field"), shown.alias("value"))

    members = F.zip_with(plain, marked, member)
    return F.filter(members, lambda m, i: ~F.exists(F.slice(members, i + 2, F.size(members)), lambda later: later["field"] == m["field"]))
