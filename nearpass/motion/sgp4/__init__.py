"""Spark column expressions for SGP4, the orbit model that published element sets are fitted to.

The equations come from Spacetrack Report No. 3 (Hoots and Roehrich, 1980) with the corrections in
"Revisiting Spacetrack Report #3" (Vallado, Crawford, Hujsak and Kelso, 2006), and coefficient names
follow those papers. Internally, lengths are in Earth radii, times in minutes and angles in radians.
"""

__all__ = []
