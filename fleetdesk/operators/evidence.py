"""Photo evidence: intake, ordering, the report's two-per-row grid, and the
image check against the 1920-pixel bound.

Evidence is the largest table and one request may hold a large share of it,
so nothing here windows over a request: ordering positions come from the
range-partitioned numbering of :mod:`fleetdesk.operators.ranking`.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetdesk.operators.ranking import positions_in_group

# Order of a photo when none is given.
DEFAULT_SEQUENCE = 10
# Longest side, in pixels, that a stored photo may have.
IMAGE_BOUND = 1920

# File signatures (hex) of the recognised image formats.
PNG_SIGNATURE = "89504E470D0A1A0A"
JPEG_SIGNATURE = "FFD8FF"
GIF_SIGNATURES = ("474946383761", "474946383961")  # 'GIF87a', 'GIF89a'


def order_sequence(c: Column | str = "sequence") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(DEFAULT_SEQUENCE)).cast("int")


def parent_flag(evidence: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``is_valid``: the row's request exists."""
    parents = requests.select(F.col("request_id").alias("_parent")).distinct()
    return evidence.join(parents, F.col("request_id") == F.col("_parent"), "left").withColumn(
        "is_valid", F.col("_parent").isNotNull()
    ).drop("_parent")


def evidence_intake(evidence: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct evidence with the default order applied and orphans flagged."""
    return parent_flag(evidence.withColumn("sequence", order_sequence()), requests)


def cascade_delete(evidence: DataFrame, deleted: DataFrame) -> DataFrame:
    """Evidence without the photos of ``deleted`` requests."""
    return evidence.join(deleted.select("request_id"), "request_id", "left_anti").select(*evidence.columns)


def evidence_collect(requests: DataFrame, evidence: DataFrame) -> DataFrame:
    """(request_id, n_evidence, evidence_ids) in report order; orphans ignored.
    The per-request list is built with partial aggregation and sorted once."""
    lists = evidence.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_evidence"),
        F.array_sort(F.collect_list(F.struct(order_sequence().alias("s"), F.col("evidence_id").alias("id")))).alias(
            "_items"
        ),
    )
    out = requests.select("request_id").join(lists, "request_id", "left")
    return out.select(
        "request_id",
        F.coalesce("n_evidence", F.lit(0)).cast("long").alias("n_evidence"),
        F.coalesce(F.transform("_items", lambda x: x["id"]), F.array().cast("array<bigint>")).alias("evidence_ids"),
    )


def evidence_count(requests: DataFrame, evidence: DataFrame) -> DataFrame:
    """(request_id, n_evidence) for every request, 0 when it has none."""
    counts = evidence.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_evidence"))
    return requests.select("request_id").join(counts, "request_id", "left").select(
        "request_id", F.coalesce("n_evidence", F.lit(0)).cast("long").alias("n_evidence")
    )


def evidence_grid(evidence: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's ordered photos two per row: (request_id, grid_row,
    left/right evidence id and title). Every photo appears once."""
    own = evidence.join(requests.select("request_id").distinct(), "request_id", "left_semi")
    ordered = positions_in_group(
        own.select("request_id", "evidence_id", "name", order_sequence().alias("_seq")),
        ["request_id"],
        ["_seq", "evidence_id"],
        "_pos",
    )
    cells = ordered.select(
        "request_id",
        ((F.col("_pos") + 1) / 2).cast("int").alias("grid_row"),
        (F.col("_pos") % 2 == 1).alias("_left"),
        "evidence_id",
        F.coalesce("name", F.lit("")).alias("_title"),
    )
    return cells.groupBy("request_id", "grid_row").agg(
        F.max(F.when(F.col("_left"), F.col("evidence_id"))).alias("left_evidence_id"),
        F.max(F.when(F.col("_left"), F.col("_title"))).alias("left_title"),
        F.max(F.when(~F.col("_left"), F.col("evidence_id"))).alias("right_evidence_id"),
        F.max(F.when(~F.col("_left"), F.col("_title"))).alias("right_title"),
    )


def _hex_int(h: Column, start: int, length: int) -> Column:
    """Unsigned integer of ``length`` hex digits at 1-based ``start``."""
    return F.conv(F.substring(h, start, length), 16, 10).cast("long")


def fit_columns(width: Column, height: Column, bound: int = IMAGE_BOUND) -> dict[str, Column]:
    """oversize, and the size that keeps an image's shape within ``bound``."""
    longest = F.greatest(width, height)
    oversize = (width > bound) | (height > bound)

    def fitted(side: Column) -> Column:
        shrunk = F.greatest(F.lit(1), F.call_function("div", side * bound, longest))
        return F.when(oversize, shrunk).otherwise(side).cast("long").try_cast("int")

    return {"oversize": oversize, "fit_width": fitted(width), "fit_height": fitted(height)}


def image_profile_columns(image: Column, bound: int = IMAGE_BOUND) -> dict[str, Column]:
    """mime, width, height, oversize, fit_width, fit_height and data_uri of an
    image, read from its header bytes only (no decoding)."""
    head = F.hex(F.substring(image, 1, 24))
    is_png = F.startswith(head, F.lit(PNG_SIGNATURE))
    is_jpeg = F.startswith(head, F.lit(JPEG_SIGNATURE))
    is_gif = F.startswith(head, F.lit(GIF_SIGNATURES[0])) | F.startswith(head, F.lit(GIF_SIGNATURES[1]))
    mime = F.when(is_png, "image/png").when(is_jpeg, "image/jpeg").when(is_gif, "image/gif")
    # PNG: big-endian 32-bit width and height at byte offsets 16 and 20.
    png_w = F.when(F.length(head) >= 48, _hex_int(head, 33, 8))
    png_h = F.when(F.length(head) >= 48, _hex_int(head, 41, 8))
    # GIF: little-endian 16-bit width and height at byte offsets 6 and 8.
    gif_w = F.when(F.length(head) >= 20, F.conv(F.concat(F.substring(head, 15, 2), F.substring(head, 13, 2)), 16, 10))
    gif_h = F.when(F.length(head) >= 20, F.conv(F.concat(F.substring(head, 19, 2), F.substring(head, 17, 2)), 16, 10))
    width = F.when(is_png, png_w).when(is_gif, gif_w.cast("long"))
    height = F.when(is_png, png_h).when(is_gif, gif_h.cast("long"))
    encoded = F.regexp_replace(F.base64(image), r"[\r\n]", "")
    return {
        "mime": mime,
        # Out-of-range header values read as unknown rather than failing.
        "width": width.try_cast("int"),
        "height": height.try_cast("int"),
        **fit_columns(width, height, bound),
        "data_uri": F.when(mime.isNotNull(), F.concat(F.lit("data:"), mime, F.lit(";base64,"), encoded)),
    }


def image_profile(evidence: DataFrame, bound: int = IMAGE_BOUND, with_uri: bool = True) -> DataFrame:
    """Per photo with an image: format, size, fit within ``bound`` and the
    data URI for embedding."""
    cols = image_profile_columns(F.col("image"), bound)
    if not with_uri:
        cols.pop("data_uri")
    return evidence.filter(F.col("image").isNotNull()).select(
        "evidence_id", *[c.alias(name) for name, c in cols.items()]
    )


def jpeg_size(image: bytes) -> tuple[int | None, int | None]:
    """Width and height from a JPEG's frame header, found by stepping over the segments
    before it; nulls where there is no sound one."""
    unknown = None, None
    at = 2
    while at < len(image) and image[at] == 0xFF:
        while at < len(image) and image[at] == 0xFF:
            at += 1
        marker, length = image[at : at + 1], int.from_bytes(image[at + 1 : at + 3])
        if marker == b"\x01" or b"\xd0" <= marker <= b"\xd7":
            at += 1
            continue
        if marker in (b"", b"\xd9", b"\xda") or length < 2 or at + 3 > len(image):
            return unknown
        if b"\xc0" <= marker <= b"\xcf" and marker not in (b"\xc4", b"\xc8", b"\xcc"):
            height, width = int.from_bytes(image[at + 4 : at + 6]), int.from_bytes(image[at + 6 : at + 8])
            return (width, height) if width and height and at + 8 <= len(image) else unknown
        at += 1 + length
    return unknown


def jpeg_sizes(evidence: DataFrame, bound: int = IMAGE_BOUND) -> DataFrame:
    """Size of each JPEG photo and its fit within ``bound``, one row per evidence id.
    ``evidence`` may repeat identical rows; they go once the bytes are reduced to sizes."""

    @F.pandas_udf("width int, height int")
    def size(images: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([jpeg_size(i) for i in images], columns=["width", "height"], dtype="Int32")

    jpegs = evidence.filter(F.startswith(F.hex(F.substring("image", 1, 3)), F.lit(JPEG_SIGNATURE)))
    sizes = jpegs.select("evidence_id", size("image").alias("_size")).select("evidence_id", "_size.*")
    fits = fit_columns(F.col("width").cast("long"), F.col("height").cast("long"), bound)
    return sizes.dropDuplicates(["evidence_id"]).select("*", *[c.alias(name) for name, c in fits.items()])


def photo_facts(evidence: DataFrame) -> DataFrame:
    """Small per-photo facts computed where the photo is read, one row per
    evidence id: request_id, name, whether an image is present, its length,
    format, size, oversize flag and digests. ``evidence`` may repeat
    identical rows; they are removed after the bytes are reduced to these
    facts, so the image bytes themselves are never shuffled."""
    prof = image_profile_columns(F.col("image"))
    has_image = F.col("image").isNotNull() & (F.length("image") > 0)
    return evidence.select(
        "evidence_id",
        "request_id",
        "name",
        has_image.alias("has_image"),
        F.coalesce(F.length("image"), F.lit(0)).cast("long").alias("image_bytes"),
        prof["mime"].alias("mime"),
        prof["width"].alias("width"),
        prof["height"].alias("height"),
        prof["oversize"].alias("oversize"),
        F.when(has_image, F.md5("image")).alias("image_md5"),
        F.when(has_image, F.sha2("image", 256)).alias("image_sha256"),
    ).dropDuplicates(["evidence_id"])
