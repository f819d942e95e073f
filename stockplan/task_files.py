"""Access shared storage through PyArrow in Python tasks, where the Hadoop FileSystem API is unavailable."""

from __future__ import annotations

from pyarrow import fs

from stockplan.session import register_module_by_value

register_module_by_value(__name__)

# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to the equivalent Arrow URI."""
    scheme, colon, rest = uri.partition(":")
    return ARROW_SCHEMES.get(scheme, scheme) + colon + rest


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified, percent-encoded URI such as ``Folder.uri``."""
    return fs.FileSystem.from_uri(to_arrow_uri(uri))
