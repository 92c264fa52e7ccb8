"""visitflow: scenic-area visit analytics on Spark.

Mobile-network location pings are validated, tagged with the scenic area of
their cell, reduced to hourly area change points per subscriber, and turned
into daily visits with entry time, exit time, dwell and a work region.
Keyed trip tables with latest-version upserts and a bulk document insert
complete the library. Everything is expressed as DataFrame transformations;
I/O lives at the edges (``sources``, ``sinks``) and jobs are assembled in
``plans``.
"""

__version__ = "0.1.0"
