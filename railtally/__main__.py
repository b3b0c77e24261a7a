"""Entry point for ``python -m railtally`` and ``spark-submit``."""

from railtally.cli import main

if __name__ == "__main__":
    main()
