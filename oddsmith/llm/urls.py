"""SQL expressions for parsing URLs. All parts are empty if the URL is null or lacks ``://``."""

import string

_URL_PARTS_PATTERN = r"r'://([^/?#]*)([^?#]*)\??([^#]*)'"


def _part(url: str, group_index: int) -> str:
    return f"regexp_extract(coalesce({url}, ''), {_URL_PARTS_PATTERN}, {group_index})"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def url_host(url: str) -> str:
    """Extract the lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(_part(url, 1))


def url_path(url: str) -> str:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _part(url, 2)


def url_query(url: str) -> str:
    """Extract the query string: the text after the path's ``?`` up to ``#``."""
    return _part(url, 3)


def surt_key(url: str) -> str:
    """Build the SURT key that web archives use to index a URL, e.g. ``com,example)/a?x=1&y=2``.

    Pages from the same domain sort together. The URL is canonicalized by lowercasing it, sorting
    query parameters, and removing the scheme, user info, leading ``www``, default ports and
    fragment.
    """
    host = rf"regexp_replace({url_host(url)}, r'^(.*@)?(www\d*\.)?|:(80|443)$', '')"
    reversed_host = rf"array_join(reverse(split({host}, r'\.')), ',')"
    path = f"coalesce(nullif(lower({url_path(url)}), ''), '/')"
    query = (
        f"nullif(array_join(sort_array(split(lower({url_query(url)}), '&')), '&'), '')"
    )
    key = f"concat_ws('?', concat({reversed_host}, ')', {path}), {query})"
    return f"IF(contains({url}, '://'), {key}, coalesce({url}, ''))"
