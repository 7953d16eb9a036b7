"""Extract the registrable domain (eTLD+1) from a URL or host name."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, nullif, regexp_extract

from areashift.functions.sql import ColumnOrName

# Second-level labels commonly used by country-code registries, as in example.co.uk.
SECOND_LEVEL_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gouv",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
    "sch",
)
# Hosting services whose subdomains have different owners.
SHARED_SUFFIXES = (
    "blogspot.com",
    "github.io",
    "netlify.app",
    "substack.com",
    "tumblr.com",
    "wordpress.com",
)

_URL_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"


def registrable_domain(
    url: ColumnOrName, shared_suffixes: Sequence[str] = SHARED_SUFFIXES
) -> Column:
    """Return the lowercase registrable domain of a URL or host name: its public suffix plus one label.

    The suffix is one of ``shared_suffixes``, one of ``SECOND_LEVEL_LABELS`` under a country-code TLD, or else the
    last label. IP addresses and single-label names are kept whole. Null or empty input returns null.
    """
    host = btrim(regexp_extract(lower(url), _URL_HOST_PATTERN, 1), lit(". \t\r\n"))
    suffixes = [
        *(rf"\Q{suffix}\E" for suffix in shared_suffixes),
        rf"(?:{'|'.join(SECOND_LEVEL_LABELS)})\.[a-z]{{2}}",
    ]
    domain = regexp_extract(
        host, rf"(?:^|\.)([^.]++\.(?:{'|'.join(suffixes)}|[^.\d\]][^.\]]*+))$", 1
    )
    return coalesce(nullif(domain, lit("")), nullif(host, lit("")))
