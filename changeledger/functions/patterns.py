"""Regular expressions the rule sets and flags rely on.

Two email patterns exist on purpose and disagree on short domains
(``a@b.c`` passes only the loose one): the rule sets use the loose one,
the ``is_valid_email`` flag the strict one.  ``\\z`` is the end of the value; ``$``
would also match before a line break at its end.
"""

# Loose email shape used by the quality rules: something, an @, something, a dot, something.
EMAIL_LOOSE = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"

# Strict email shape used by the is_valid_email flag: ASCII local part and a letter-only top-level domain.
EMAIL_STRICT = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

# Two upper-case letters, the shape of a US state code.
STATE_CODE = r"^[A-Z]{2}\z"

