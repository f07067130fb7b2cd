"""Column expressions used by the reports. All run inside the JVM."""

from seatlake.functions.seats import ASCII_SPACE, ascii_trim, seats, seats_sql
from seatlake.functions.text import clean_text, is_padded, nfkc_trim

__all__ = ["ASCII_SPACE", "ascii_trim", "seats", "seats_sql", "clean_text", "is_padded", "nfkc_trim"]
