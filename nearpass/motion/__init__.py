"""Motion models that propagate element sets to positions and velocities on a time grid.

A model is a function ``(elements, grid) -> states``. It receives one row per decoded element set, calls
``grid.expand`` after any per-set initialization, and adds the six state columns. If it cannot compute
a state, it leaves those columns null or NaN, and only that state is dropped.
"""
