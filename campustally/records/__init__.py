"""Parsers for the raw input formats.

Every parser takes a batch or streaming DataFrame with a ``line`` column and keeps all of its rows.
It adds the typed fields and ``problem``, which holds the reject reason for a malformed line and is
null for a valid one. ``BadLines`` then determines how malformed lines are handled.
"""
