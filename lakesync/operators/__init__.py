"""DataFrame-to-DataFrame transforms.  They do no I/O, so batch and streaming share them."""
