"""PySpark jobs for a bus-ticket seller.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations and
``sources`` the readers and writers. ``plans`` composes them into batch jobs and reports, and
``streaming`` provides the streaming equivalents.
"""

__version__ = "0.1.0"
