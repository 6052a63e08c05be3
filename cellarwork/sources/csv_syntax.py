"""Shared CSV quoting rules, as Java regular expressions for full texts and single lines.

A quote opens a quoted field only at the start of a field, and only if it is closed within
``MAX_FIELD_NEWLINES`` newlines. Any other quote is a literal, so an unmatched quote cannot corrupt
parsing. Possessive quantifiers prevent stack overflows on long fields.
"""

MAX_FIELD_NEWLINES = 10_000

# The content of a quoted field within one line: anything except an unescaped (undoubled) quote.
_QUOTED_CONTENT = r'[^"\n]*+(?:""[^"\n]*+)*+'
_UNQUOTED_CONTENT = r"[^,\n]*+"

FIELD = rf'(?:"{_QUOTED_CONTENT}(?:\n{_QUOTED_CONTENT}){{0,{MAX_FIELD_NEWLINES}}}+")?+{_UNQUOTED_CONTENT}'
# The next record, skipping any byte order mark and empty lines.
NEXT_RECORD = rf"\G(?:\A\x{{FEFF}})?+(?:\r?(?:\n|\z))*+(?!\z)({FIELD}(?:,{FIELD})*+)\n?"

# A line that leaves the quote state unchanged, whether it starts inside or outside a quoted field.
QUOTE_NEUTRAL_LINE = rf"\A{_QUOTED_CONTENT}\z"
# A line that starts at a field boundary and ends inside a quoted field.
OPEN_QUOTE_LINE = rf'\A\x{{FEFF}}?+(?:(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT},)*+"{_QUOTED_CONTENT}\z'
