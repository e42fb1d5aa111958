"""Entry point for ``python -m dockroutes`` and for ``spark-submit``."""

from dockroutes.cli import main

if __name__ == "__main__":
    main()
