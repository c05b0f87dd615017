"""Jobs that modify tables. They validate first, write new versions to an output directory and leave inputs intact."""
