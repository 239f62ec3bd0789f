"""tvlens: customer profiles from the viewing and search logs of a pay-TV service, as Spark jobs.

The package is a set of ``DataFrame -> DataFrame`` operators (``tvlens.operators``), column
expressions (``tvlens.functions``), readers and writers (``tvlens.sources``, ``tvlens.sinks``),
end-to-end jobs over a folder of tables (``tvlens.plans``) and Structured Streaming jobs
(``tvlens.streaming``).
"""

__version__ = "0.1.0"
