"""Opening shared folders from inside tasks: local, HDFS, S3 and GCS locations all work."""

from urllib.parse import quote

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path or URI, and the path within it."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
