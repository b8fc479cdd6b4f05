"""Replace non-word characters in text with spaces."""

import unicodedata

_ASCII_BYTES = bytes(range(128))
_ALPHA_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_ALNUM_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def replace_non_word_chars(text: str, with_digits: bool = False) -> bytes:
    """Return the text as UTF-8 with each non-word character replaced by a space.

    Word characters are letters, combining marks and, if ``with_digits`` is set, digits. Translation tables are several
    times faster than a regular expression here.
    """
    non_ascii = text.encode().translate(None, _ASCII_BYTES).decode()
    if non_ascii and not non_ascii.isalpha():
        categories = "LMN" if with_digits else "LM"
        text = text.translate(
            {
                ord(c): " "
                for c in set(non_ascii)
                if unicodedata.category(c)[0] not in categories
            }
        )
    return text.encode().translate(_ALNUM_TABLE if with_digits else _ALPHA_TABLE)
