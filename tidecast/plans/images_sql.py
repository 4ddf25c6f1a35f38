"""DuckDB SQL reference queries for ``plans.images``."""

_VALIDATED_IMAGES = """
checked AS (
    SELECT *, CASE WHEN pixels IS NULL THEN 'no_pixels'
                   WHEN least(height, width, channels) <= 0
                        OR len(pixels) <> CAST(height AS HUGEINT) * width * channels THEN 'bad_shape'
                   WHEN len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) < len(pixels) THEN 'bad_pixel'
              END AS fault
    FROM images
)"""

IMAGE_VALIDATION = f"""
WITH {_VALIDATED_IMAGES}
SELECT image_id, checked.dataset, split,
       coalesce(fault, CASE WHEN label IS NULL THEN 'unlabelled' WHEN line IS NULL THEN 'bad_label' ELSE 'ok' END)
           AS status
FROM checked LEFT JOIN class_labels ON class_labels.dataset = checked.dataset AND class_no = label"""

NORMALIZE_IMAGES = f"""
WITH {_VALIDATED_IMAGES},
planes AS (
    SELECT *, if(channels = 1, 0.13, [0.485, 0.456, 0.406][c + 1]) AS mean,
           if(channels = 1, 0.31, [0.229, 0.224, 0.225][c + 1]) AS deviation
    FROM (SELECT *, unnest(range(channels)) AS c FROM checked WHERE fault IS NULL AND channels IN (1, 3))
)
SELECT image_id, CAST(c AS INTEGER) AS channel, height, width,
       [CAST((p / 255 - mean) / deviation AS FLOAT) FOR p IN list_slice(pixels, c + 1, len(pixels), channels)] AS plane
FROM planes"""

CENTER_CROP_PHOTOS = f"""
WITH {_VALIDATED_IMAGES},
cells AS (
    SELECT image_id, width, least(height, 224) AS new_height, least(width, 224) AS new_width,
           (height - new_height) // 2 AS top_offset, (width - new_width) // 2 AS left_offset,
           unnest(pixels) AS pixel, unnest(range(len(pixels))) AS i
    FROM checked WHERE dataset = 'photo' AND channels = 3 AND fault IS NULL
)
SELECT image_id, top_offset, left_offset, new_height AS height, new_width AS width, list(pixel ORDER BY i) AS pixels
FROM cells
WHERE i // 3 // cells.width - top_offset BETWEEN 0 AND new_height - 1
  AND i // 3 % cells.width - left_offset BETWEEN 0 AND new_width - 1
GROUP BY image_id, top_offset, left_offset, new_height, new_width"""
