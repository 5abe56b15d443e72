"""End-to-end pipelines that orchestrate the stages from landed pages to published, validated marts."""
