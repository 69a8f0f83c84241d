import tracemalloc

from numpy.testing import assert_allclose

from tallyloom.operators.decomposition.nmf import nonnegative_least_squares


def test_nnls_recovers_known_weights_with_bounded_peak_memory(random):
    components = random.random((20, 60)) ** 4
    weights = random.normal(size=(1_600, 20)).clip(0)
    gram = components @ components.T
    targets = weights @ gram
    tracemalloc.start()
    actual = nonnegative_least_squares(gram, targets, steps=500)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert_allclose(actual, weights, rtol=0, atol=1e-9)
    assert peak_bytes < 4.5 * targets.nbytes
