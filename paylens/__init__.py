"""paylens: a PySpark analytics engine for quarterly digital-payments data.

Raw listings of delivered JSON files become a twelve-table star schema
(``paylens.plans.load``), checked by a quality gate (``paylens.plans.quality``)
and queried through a catalogue of DataFrame functions (``paylens.plans``).
"""
