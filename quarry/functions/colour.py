"""Colour-space conversions as column expressions (sRGB with a D65 white point).

All arithmetic is in double precision; the expressions are plain ``when``/``pow``
arithmetic, so they compile into the surrounding whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# sRGB -> XYZ matrix rows (D65) and the D65 reference white used to normalize X and Z.
RGB_TO_XYZ = (
    (0.412453, 0.357580, 0.180423),
    (0.212671, 0.715160, 0.072169),
    (0.019334, 0.119193, 0.950227),
)
WHITE_X, WHITE_Z = 0.95047, 1.08883

# CIE LAB constants: the linear-segment threshold and slope of f(t), and its offset 16/116.
LAB_EPSILON = 0.008856
LAB_KAPPA = 7.787
LAB_OFFSET = 16.0 / 116.0
# Threshold for inverting f: the value f takes at LAB_EPSILON.
LAB_INVERSE_THRESHOLD = 0.206893
# sRGB companding thresholds (encoded and linear side).
SRGB_ENCODED_THRESHOLD = 0.04045
SRGB_LINEAR_THRESHOLD = 0.0031308


def _num(v: float) -> str:
    """A Spark SQL double literal (a bare 0.5 would be read as a DECIMAL)."""
    return f"{v!r}D"


def _sql_linearize(c: str) -> str:
    return (f"CASE WHEN {c} > {_num(SRGB_ENCODED_THRESHOLD)} "
            f"THEN power(({c} + 0.055D) / 1.055D, 2.4D) ELSE {c} / 12.92D END")


def _sql_f(t: str) -> str:
    return (f"CASE WHEN {t} > {_num(LAB_EPSILON)} THEN power({t}, 1.0D / 3.0D) "
            f"ELSE {_num(LAB_KAPPA)} * {t} + 16.0D / 116.0D END")


def rgb_to_lab_statement(r: str = "R", g: str = "G", b: str = "B", input_bytes: bool = True,
                         source: str = "__THIS__", prefix: str = "lab") -> str:
    """A SELECT adding ``<prefix>L``, ``<prefix>A``, ``<prefix>B`` to every row of ``source``.

    Written as nested SELECTs so each stage is computed once; intermediate columns are
    named ``_lab_*``.  With the default ``source`` it is a ``SQLTransformer`` statement,
    so a fitted pipeline can take raw R, G, B.
    """
    scale = " / 255.0D" if input_bytes else ""
    (m00, m01, m02), (m10, m11, m12), (m20, m21, m22) = RGB_TO_XYZ
    linear = (f"SELECT *, {_sql_linearize(f'CAST({r} AS DOUBLE){scale}')} AS _lab_r, "
              f"{_sql_linearize(f'CAST({g} AS DOUBLE){scale}')} AS _lab_g, "
              f"{_sql_linearize(f'CAST({b} AS DOUBLE){scale}')} AS _lab_b FROM {source}")
    xyz = (f"SELECT *, ({_num(m00)} * _lab_r + {_num(m01)} * _lab_g + {_num(m02)} * _lab_b)"
           f" / {_num(WHITE_X)} AS _lab_x, "
           f"{_num(m10)} * _lab_r + {_num(m11)} * _lab_g + {_num(m12)} * _lab_b AS _lab_y, "
           f"({_num(m20)} * _lab_r + {_num(m21)} * _lab_g + {_num(m22)} * _lab_b)"
           f" / {_num(WHITE_Z)} AS _lab_z FROM ({linear}) _lab1")
    fs = (f"SELECT *, {_sql_f('_lab_x')} AS _lab_fx, {_sql_f('_lab_y')} AS _lab_fy, "
          f"{_sql_f('_lab_z')} AS _lab_fz FROM ({xyz}) _lab2")
    return (f"SELECT *, 116.0D * _lab_fy - 16.0D AS {prefix}L, "
            f"500.0D * (_lab_fx - _lab_fy) AS {prefix}A, "
            f"200.0D * (_lab_fy - _lab_fz) AS {prefix}B FROM ({fs}) _lab3")


def _unit(c: Column, input_bytes: bool) -> Column:
    c = c.cast("double")
    return c / F.lit(255.0) if input_bytes else c


def _linearize(c: Column) -> Column:
    return F.when(c > SRGB_ENCODED_THRESHOLD,
                  F.pow((c + 0.055) / 1.055, 2.4)).otherwise(c / 12.92)


def _f(t: Column) -> Column:
    return F.when(t > LAB_EPSILON, F.pow(t, 1.0 / 3.0)).otherwise(LAB_KAPPA * t + LAB_OFFSET)


def rgb_to_lab(r: Column, g: Column, b: Column, input_bytes: bool = True
               ) -> tuple[Column, Column, Column]:
    """(L, A, B) of an sRGB colour; channels are 0-255 when ``input_bytes`` else 0-1.

    The same formula as ``rgb_to_lab_statement``, as column expressions.
    """
    rl, gl, bl = (_linearize(_unit(c, input_bytes)) for c in (r, g, b))
    (m00, m01, m02), (m10, m11, m12), (m20, m21, m22) = RGB_TO_XYZ
    x = (m00 * rl + m01 * gl + m02 * bl) / WHITE_X
    y = m10 * rl + m11 * gl + m12 * bl
    z = (m20 * rl + m21 * gl + m22 * bl) / WHITE_Z
    fx, fy, fz = _f(x), _f(y), _f(z)
    return 116.0 * fy - 16.0, 500.0 * (fx - fy), 200.0 * (fy - fz)


def _invert_3x3(m):
    (a, b, c), (d, e, f), (g, h, i) = m
    det = a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
    return (
        ((e * i - f * h) / det, (c * h - b * i) / det, (b * f - c * e) / det),
        ((f * g - d * i) / det, (a * i - c * g) / det, (c * d - a * f) / det),
        ((d * h - e * g) / det, (b * g - a * h) / det, (a * e - b * d) / det),
    )


XYZ_TO_RGB = _invert_3x3(RGB_TO_XYZ)


def _f_inverse(t: Column) -> Column:
    return F.when(t > LAB_INVERSE_THRESHOLD, F.pow(t, 3.0)).otherwise(
        (t - LAB_OFFSET) / LAB_KAPPA)


def _compand(c: Column) -> Column:
    return F.when(c > SRGB_LINEAR_THRESHOLD,
                  1.055 * F.pow(c, 1.0 / 2.4) - 0.055).otherwise(12.92 * c)


def lab_to_rgb(lum: Column, a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Inverse of ``rgb_to_lab``: sRGB channels in 0-255 (unrounded), clipped to range."""
    fy = (lum.cast("double") + 16.0) / 116.0
    fx = fy + a.cast("double") / 500.0
    fz = fy - b.cast("double") / 200.0
    x = _f_inverse(fx) * WHITE_X
    y = _f_inverse(fy)
    z = _f_inverse(fz) * WHITE_Z
    out = []
    for row in XYZ_TO_RGB:
        linear = row[0] * x + row[1] * y + row[2] * z
        out.append(F.least(F.greatest(_compand(linear), F.lit(0.0)), F.lit(1.0)) * 255.0)
    return out[0], out[1], out[2]


def rgb_to_hsv(r: Column, g: Column, b: Column, input_bytes: bool = True
               ) -> tuple[Column, Column, Column]:
    """(H, S, V), each in [0, 1], of an RGB colour."""
    r, g, b = (_unit(c, input_bytes) for c in (r, g, b))
    v = F.greatest(r, g, b)
    d = v - F.least(r, g, b)
    sixth = (F.when((r > g) & (r > b), F.try_divide(g - b, d))
             .when(g > b, 2.0 + F.try_divide(b - r, d))
             .otherwise(4.0 + F.try_divide(r - g, d))) / 6.0
    h = F.when(d == 0, F.lit(0.0)).otherwise(
        F.when(sixth < 0, sixth + 1.0).otherwise(sixth))
    s = F.when(d == 0, F.lit(0.0)).otherwise(F.try_divide(d, v))
    return h, s, v
