"""Create PyArrow filesystems for storage URIs from the session's Hadoop settings."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyarrow import fs

# Matches the Hadoop S3 and Azure connector settings that are passed to tasks.
SETTINGS_PATTERN = r"fs\.(s3a|azure)\."
S3_SCHEMES = ("s3", "s3a", "s3n")
AZURE_SCHEMES = ("abfs", "abfss", "wasb", "wasbs")
# Maps PyArrow S3 options to the equivalent Hadoop keys under ``fs.s3a``.
S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "region": "endpoint.region",
    "endpoint_override": "endpoint",
}


def resolve_s3_options(
    bucket: str, settings: Mapping[str, str]
) -> dict[str, str | bool]:
    """Return PyArrow S3 options for ``bucket``. Per-bucket settings override global ones."""

    def get_setting(name: str) -> str:
        return settings.get(f"fs.s3a.bucket.{bucket}.{name}") or settings.get(
            f"fs.s3a.{name}", ""
        )

    options = {
        option: get_setting(name)
        for option, name in S3_OPTIONS.items()
        if get_setting(name)
    }
    if get_setting("connection.ssl.enabled") == "false":
        options["scheme"] = "http"
    if get_setting("aws.credentials.provider").endswith(
        ".AnonymousAWSCredentialsProvider"
    ):
        options["anonymous"] = True
    return options


def open_folder(uri: str, settings: Mapping[str, str]) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a fully qualified ``uri``, without trailing slashes."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(\w+):(?://([^/]*))?(.*?)/*", uri
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    if scheme in S3_SCHEMES:
        options = resolve_s3_options(authority, settings)
        if not options.keys() & {"region", "endpoint_override"}:
            options["region"] = fs.resolve_s3_region(authority)
        return fs.S3FileSystem(**options), authority + path
    if scheme in AZURE_SCHEMES:
        container, _, host = authority.partition("@")
        key = settings.get(f"fs.azure.account.key.{host}") or settings.get(
            "fs.azure.account.key"
        )
        return (
            fs.AzureFileSystem(host.partition(".")[0], account_key=key),
            container + path,
        )
    filesystem, bucket = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, bucket.rstrip("/") + path
