"""DataFrame transformations.

``relational``, ``ordering``, ``graph``, ``assembly``, ``conformance`` and ``envelopes`` are general-purpose
building blocks. Each of the other modules implements the business rules for one part of the groundwater domain.
"""
