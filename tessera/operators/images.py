"""Colourisation training sets on decoded pixel tables ``(image_id, y, x, r, g, b)``.

sRGB (D65) <-> CIE Lab conversion in plain column arithmetic, so it runs inside
whole-stage code generation over any number of pixels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# D65 reference white and the sRGB linear-RGB -> XYZ matrix (rows give X, Y, Z).
WHITE = (0.95047, 1.0, 1.08883)
RGB_TO_XYZ = ((0.412453, 0.357580, 0.180423),
              (0.212671, 0.715160, 0.072169),
              (0.019334, 0.119193, 0.950227))
EPSILON = 0.008856
KAPPA = 7.787


def _linear(c: Column) -> Column:
    return F.when(c > 0.04045, F.pow((c + 0.055) / 1.055, 2.4)).otherwise(c / 12.92)


def _gamma(c: Column) -> Column:
    return F.when(c > 0.0031308, 1.055 * F.pow(c, 1 / 2.4) - 0.055).otherwise(12.92 * c)


def _f(t: Column) -> Column:
    return F.when(t > EPSILON, F.pow(t, 1 / 3)).otherwise(KAPPA * t + 16 / 116)


def _f_inv(t: Column) -> Column:
    return F.when(F.pow(t, 3) > EPSILON, F.pow(t, 3)).otherwise((t - 16 / 116) / KAPPA)


def rgb_to_lab(r: Column, g: Column, b: Column) -> tuple[Column, Column, Column]:
    """8-bit sRGB to CIE Lab (D65)."""
    lin = [_linear(c / 255.0) for c in (r, g, b)]
    xyz = [sum(m * c for m, c in zip(row, lin)) for row in RGB_TO_XYZ]
    fx, fy, fz = (_f(v / w) for v, w in zip(xyz, WHITE))
    return 116 * fy - 16, 500 * (fx - fy), 200 * (fy - fz)


def _inverse(matrix):
    (a, b, c), (d, e, f), (g, h, i) = matrix
    det = a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
    return ((( e * i - f * h) / det, -(b * i - c * h) / det, (b * f - c * e) / det),
            (-(d * i - f * g) / det, (a * i - c * g) / det, -(a * f - c * d) / det),
            (( d * h - e * g) / det, -(a * h - b * g) / det, (a * e - b * d) / det))


XYZ_TO_RGB = _inverse(RGB_TO_XYZ)


def lab_to_rgb(lightness: Column, a: Column, b: Column) -> tuple[Column, Column, Column]:
    """CIE Lab (D65) to sRGB in [0, 1], the exact inverse of :func:`rgb_to_lab`, clipped."""
    fy = (lightness + 16) / 116
    fx = fy + a / 500
    fz = fy - b / 200
    xyz = [_f_inv(fx) * WHITE[0], _f_inv(fy) * WHITE[1], _f_inv(fz) * WHITE[2]]
    lin = [sum(m * c for m, c in zip(row, xyz)) for row in XYZ_TO_RGB]
    return tuple(F.least(F.greatest(_gamma(F.greatest(c, F.lit(0.0))), F.lit(0.0)), F.lit(1.0)) for c in lin)


def colour_training_pairs(pixels: DataFrame) -> DataFrame:
    """Per pixel: input ``l_in = L / 100`` and targets ``a_out = (a + 128) / 255``,
    ``b_out = (b + 128) / 255``; with each image's ``rows`` and ``cols``."""
    lightness, a, b = rgb_to_lab(F.col("r").cast("double"), F.col("g").cast("double"), F.col("b").cast("double"))
    sizes = pixels.groupBy(F.col("image_id").alias("__img")).agg(
        (F.max("y") + 1).cast("int").alias("rows"), (F.max("x") + 1).cast("int").alias("cols"))
    return (pixels.select("image_id", "y", "x", (lightness / 100).alias("l_in"), ((a + 128) / 255).alias("a_out"),
                          ((b + 128) / 255).alias("b_out"))
            .join(sizes, F.col("image_id") == F.col("__img"), "inner").drop("__img"))


def assemble_colorized(lightness: DataFrame, chroma: DataFrame, out_height: int = 300) -> DataFrame:
    """Join predicted chroma to lightness per pixel and convert back to 8-bit RGB; the
    output size keeps the aspect ratio at ``out_height`` rows."""
    j = lightness.join(chroma, ["image_id", "y", "x"], "inner")
    r, g, b = lab_to_rgb(100 * F.col("l_in"), 255 * F.col("a_out") - 128, 255 * F.col("b_out") - 128)
    return j.select("image_id", "y", "x",
                    F.round(r * 255).cast("int").alias("r"), F.round(g * 255).cast("int").alias("g"),
                    F.round(b * 255).cast("int").alias("b"),
                    F.lit(out_height).cast("int").alias("out_height"),
                    F.floor(F.lit(float(out_height)) / (F.col("rows") / F.col("cols"))).cast("int").alias("out_width"))
