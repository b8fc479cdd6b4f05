"""The segmentation job: cluster the saved customer features into three named K-Means segments."""

from tillwise.operators.kmeans import N_STARTS, SEED
from tillwise.operators.segment_reports import segment_centroids, segment_profiles
from tillwise.operators.segments import fit_segments
from tillwise.plans.workspace import Reports, Workspace
from tillwise.scratch import materialize

OUTPUTS = ("customer_segments",)


def run_segmentation(
    workspace: Workspace, n_starts: int = N_STARTS, seed: int = SEED
) -> Reports:
    """Fit and save the segments; report their sizes and their raw and standardized means."""
    segments = fit_segments(
        materialize(workspace.load("customer_features")), n_starts, seed
    )
    workspace.save("customer_segments", segments)
    return workspace.report(
        {
            "segment_profiles": segment_profiles(segments).orderBy("cluster_id"),
            "segment_centroids": segment_centroids(segments).orderBy("cluster_id"),
        }
    )
