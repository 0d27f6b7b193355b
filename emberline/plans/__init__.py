"""The five pipeline tasks that turn raw feeds into maps, reports and a model, and the runner that orchestrates them."""
