"""Aggregate expressions."""


def value_if(condition: str, value: str) -> str:
    """Return the value if the condition is true, else null, which aggregates ignore. Also works in window functions."""
    return f"IF({condition}, {value}, NULL)"


def collect_ordered(order_by: str, value: str, where: str = "true") -> str:
    """Collect the group's values into an array, sorted by ``order_by`` ascending."""
    item = f"named_struct('place', {order_by}, 'item', {value})"
    return f"sort_array(collect_list({value_if(where, item)})).item"


def mean_squared_error(error: str, where: str = "true") -> str:
    return f"avg({value_if(where, f'pow({error}, 2)')})"
