"""DataFrame transformations.

The top-level modules are generic building blocks that stay parallel under heavy key skew. The
subpackages use them to implement the retail, dispatch and data-quality transformations.
"""
