"""Entry point for ``python -m songlab``."""

from songlab.cli import main

if __name__ == "__main__":
    main()
