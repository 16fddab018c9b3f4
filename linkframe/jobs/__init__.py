"""Bundled job configurations for client register tables. Copy one as a template for your own job."""

from __future__ import annotations

from importlib import resources

from linkframe.plans.description import Job, MasterJob, load_job, load_master_job


def load_bundled_job(name: str) -> Job:
    """Load a job from the bundled config file ``<name>.toml``."""
    with resources.as_file(resources.files(__name__) / f"{name}.toml") as path:
        return load_job(path)


def load_bundled_master_job(name: str) -> MasterJob:
    """Load a multi-source job from the bundled config file ``<name>.toml``."""
    with resources.as_file(resources.files(__name__) / f"{name}.toml") as path:
        return load_master_job(path)
